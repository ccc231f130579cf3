"""Python code on the executors: the package itself, and values that worker
processes build once and keep between tasks."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_served: set[str] = set()


# Rows can hold long texts, so their number says little about a batch's size.
BATCH_BYTES = 8 << 20


def serve_package(spark: SparkSession) -> None:
    """Let the executors import this package, which may be on the driver only,
    and keep the batches that they get small."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId not in _served:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="package-")) / package.name
        sc.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _served.add(sc.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``DataFrame.mapInArrow`` for functions of this package."""
    serve_package(df.sparkSession)
    return df.mapInArrow(function, schema)


_kept: dict[str, Any] = {}  # the value used last, so that memory stays small


class WorkerValue:
    """``build(data)``, made at first use in each worker process. ``data``
    must have a bounded size, as every executor gets a copy."""

    def __init__(self, spark: SparkSession, data: Any, build: Callable[[Any], Any]):
        self.key = uuid.uuid4().hex
        self.data = spark.sparkContext.broadcast(data)
        self.build = build

    def get(self) -> Any:
        if self.key not in _kept:
            _kept.clear()
            _kept[self.key] = self.build(self.data.value)
        return _kept[self.key]
