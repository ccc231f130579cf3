"""Reading tables written partitioned by run.

Partition values such as period '01.2026' must stay text: with Spark's
partition type inference they would come back as the number 1.2026. The
setting is switched off for the duration of the read only (file listing and
partition parsing happen when the DataFrame is created).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import settings

_AS_TEXT = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, in whatever store holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile()


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match a pattern and that Spark has written to the end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return [status.getPath().getParent().toString() for status in found or []]


def read_finished(spark: SparkSession, path: str, pattern: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from those parts of a table that are written to the
    end: the folders below ``path`` that match ``pattern``. Partition columns are
    strings."""
    parts = finished_writes(spark, os.path.join(path, pattern))
    if not parts:
        return spark.createDataFrame([], schema)
    columns = [F.col(c) for c in spark.createDataFrame([], schema).columns]
    with settings(spark, _AS_TEXT):
        return spark.read.schema(schema).option("basePath", path).parquet(*parts).select(*columns)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The columns of ``schema`` from a partitioned Parquet table, partition columns
    as strings. A table that was written without rows has no files and reads as
    empty."""
    with settings(spark, _AS_TEXT):
        return spark.read.schema(schema).parquet(path)
