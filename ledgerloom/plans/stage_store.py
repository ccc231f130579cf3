"""A staged statement that later deliveries are merged into.

Layout under ``root``::

    staged/version=V/period=P/country=C/...   staged lines of run (P, C)
    rejects/version=V/period=P/country=C/...  reject rows of run (P, C)
    versions/...                              (period, country, version) rows

A merge writes new versions only for the runs its delivery touches and then
records them in ``versions``; readers take, per run, the highest recorded
version. Nothing is ever overwritten or deleted, an interrupted merge leaves
no recorded version and is simply invisible, and merging the same delivery
twice yields the same current table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators import staging
from ledgerloom.session import new_run_dir
from ledgerloom.sources.partitioned import path_exists, read_partitioned
from ledgerloom.sources.tables import TABLE_COLUMNS

RUN = ["period", "country"]


def statement_schemas(spark: SparkSession) -> tuple[StructType, StructType]:
    """The schemas of staged lines and of rejects."""
    lines = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in TABLE_COLUMNS["settlement_lines"])
    staged, rejects = staging.stage_settlement_lines(spark.createDataFrame([], lines))
    return staged.schema, rejects.schema


class StagedStatementStore:
    """Versioned run partitions of the staged statement and its rejects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, self._path(name))

    def _current_versions(self) -> DataFrame | None:
        if not self._exists("versions"):
            return None
        return (self.spark.read.parquet(self._path("versions"))
                .groupBy(*RUN).agg(F.max("version").cast("int").alias("version")))

    def _current(self, name: str, columns: tuple[str, ...]) -> DataFrame | None:
        versions = self._current_versions()
        if versions is None or not self._exists(name):
            return None
        staged, rejects = statement_schemas(self.spark)
        schema = StructType((staged if name == "staged" else rejects).fields).add("version", "string")
        table = read_partitioned(self.spark, self._path(name), schema).withColumn(
            "version", F.col("version").cast("int"))
        return table.join(versions, RUN + ["version"], "inner").select(*columns)

    def current(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The current staged lines and rejects (None before the first merge)."""
        return (self._current("staged", staging.STAGED_STATEMENT_COLUMNS),
                self._current("rejects", staging.STATEMENT_REJECT_COLUMNS))

    def merge(self, delivery: DataFrame) -> None:
        """Merge delivered settlement lines keyed by (source_file, line_no):
        a delivered key replaces the existing row (staged or rejected), new
        keys are added and nothing else changes."""
        # The delivery is staged once; all that follows reads the result.
        path = new_run_dir(self.spark, "deliveries")
        parsed = staging.parse_settlement_lines(
            staging.one_copy_per_line(staging.drop_repeated_headers(delivery)))
        parsed.write.option("compression", "zstd").parquet(path)
        parsed = self.spark.read.schema(parsed.schema).parquet(path)
        staged_new, rejects_new = staging.split_rejects(parsed)
        touched = parsed.select(*RUN).distinct()
        # Delivered line numbers go by blocks, so the old lines of a block stay together.
        block = F.floor(F.col("line_no") / staging.BLOCK).alias("_block")
        delivered = parsed.groupBy("source_file", block).agg(F.collect_set("line_no").alias("_delivered"))
        versions = self._current_versions()
        next_version = 1 if versions is None else (
            versions.agg(F.max("version")).first()[0] + 1)
        old_staged, old_rejects = self.current()
        for name, new, old in (("staged", staged_new, old_staged),
                               ("rejects", rejects_new, old_rejects)):
            merged = new
            if old is not None:
                replaced = F.coalesce(F.array_contains("_delivered", F.col("line_no")), F.lit(False))
                kept = (old.join(touched, RUN, "left_semi").select("*", block)
                        .join(delivered, ["source_file", "_block"], "left")
                        .filter(~replaced).select(*old.columns))
                merged = kept.unionByName(new)
            (merged.withColumn("version", F.lit(next_version).cast("int"))
             .write.mode("append").partitionBy("version", *RUN).option("compression", "zstd").parquet(self._path(name)))
        touched.withColumn("version", F.lit(next_version).cast("int")).write.mode("append") \
            .parquet(self._path("versions"))
