"""Spark session settings for the reconciliation jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small join sides, coalescing of small partitions, splitting of skewed join
# partitions), session time zone fixed to UTC, and ANSI casts kept on (bad
# text is handled with try_cast, never by a failing cast).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SWITCHED = Lock()  # one thread at a time changes settings


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change session settings for the duration of a block."""
    with _SWITCHED:
        previous = {k: spark.conf.get(k, None) for k in values}
        try:
            for k, v in values.items():
                spark.conf.set(k, v)
            yield
        finally:
            for k, v in previous.items():
                spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; ``master`` and partitions are left
    to the cluster when not given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh temporary folder, since all
    of its tasks share one disk. Any other session must name shared storage:
    executors cannot read each other's local disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share; intermediate tables are stored there.")
        root = tempfile.mkdtemp(prefix="ledgerloom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of ``name`` in the shared folder.
    Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
