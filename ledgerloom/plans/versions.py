"""Written tables and files that newer versions replace, run by run.

A version is recorded under ``root/published`` once its files are written to the end,
and names the folder that holds them, partitioned by run. The current files of a run are
those of the latest version that has it; other runs keep theirs. So repeating a
write replaces what it wrote before, and nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.partitioned import finished_writes, read_finished

RUN = ["period", "country"]


def _published(spark: SparkSession, root: str) -> DataFrame:
    return read_finished(spark, os.path.join(root, "published"), "version=*",
                         "period string, country string, number long, folder string")


def new_version() -> str:
    return uuid.uuid4().hex


def record(runs: DataFrame, root: str, folder: str, version: str) -> None:
    """Make ``folder`` the current one of ``runs``. A version counts once, so a job
    that was stopped can record it again."""
    spark, path = runs.sparkSession, os.path.join(root, "published", f"version={version}")
    if not finished_writes(spark, path):
        number = (_published(spark, root).agg(F.max("number")).first()[0] or 0) + 1
        (runs.select(*RUN).distinct().select("*", F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
         .write.mode("append").parquet(path))


def current(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the folder with its current version."""
    return _published(spark, root).groupBy(*RUN).agg(F.max_by("folder", "number").alias("folder"))
