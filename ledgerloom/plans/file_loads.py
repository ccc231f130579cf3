"""Loading raw report files into staged tables.

``load_files`` scans and stages the files that no earlier load has recorded.
Layout under ``root``::

    scanned_KIND/load=L/...                the rows of the files, as scanned
    staged_KIND/load=L/period=P/...        staged rows (statements also by country)
    rejects_KIND/load=L/period=P/...       rows with unreadable amounts
    loads/load=L/...                       one audit row per file

The audit rows are written last and make a load count: readers take only loads
that have them. What a stopped load wrote stays out of sight, and the next load
does its files again. Nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.runs import period_of
from ledgerloom.operators import staging
from ledgerloom.session import new_run_dir
from ledgerloom.sources.partitioned import path_exists, read_partitioned
from ledgerloom.sources.report_files import scan_payment_report_files, scan_settlement_files

AUDIT = ("kind string, source_file string, period string, scanned_rows long, staged_rows long, "
         "rejected_rows long, amount decimal(18,2)")
FILE = ["kind", "source_file"]

# How the files of each kind are scanned and staged, and what partitions their tables.
KINDS = {
    "statement": (scan_settlement_files, staging.stage_settlement_lines, ["period", "country"]),
    "payments": (scan_payment_report_files, staging.stage_ledger_payment_lines, ["period"]),
}


def recorded_files(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows of all finished loads."""
    path = os.path.join(root, "loads")
    schema = AUDIT + ", load string"
    return read_partitioned(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_loaded(spark: SparkSession, root: str, table: str, columns: str) -> DataFrame:
    """Columns (a DDL string) of a staged or reject table, from finished loads."""
    rows = read_partitioned(spark, os.path.join(root, table), columns + ", load string")
    return rows.join(recorded_files(spark, root).select("load").distinct(), "load", "left_semi").drop("load")


def _load_kind(spark: SparkSession, files: DataFrame, root: str, load: str, kind: str) -> DataFrame:
    """Write the tables of one kind of file and return the audit rows."""
    scan, stage, keys = KINDS[kind]

    def written(rows: DataFrame, table: str, *partitions: str) -> DataFrame:
        path = os.path.join(root, f"{table}_{kind}", f"load={load}")
        rows.write.partitionBy(*partitions).parquet(path)
        return read_partitioned(spark, path, rows.schema)

    scanned = written(scan(files), "scanned")
    staged, rejects = stage(scanned)
    counts = [
        scanned.groupBy("source_file").agg(F.count("*").alias("scanned_rows")),
        written(staged.hint("rebalance", *keys), "staged", *keys).groupBy("source_file").agg(
            F.count("*").alias("staged_rows"), F.sum("amount").alias("amount")),
        written(rejects.hint("rebalance", *keys), "rejects", *keys).groupBy("source_file").agg(
            F.count("*").alias("rejected_rows")),
    ]
    audit = files.select("source_file")
    for count in counts:
        audit = audit.join(count, "source_file", "left")
    return audit.select(
        F.lit(kind).alias("kind"), "source_file", period_of(F.col("source_file")).alias("period"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("scanned_rows", "staged_rows", "rejected_rows")),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))


def load_files(spark: SparkSession, files: dict[str, DataFrame], root: str) -> DataFrame:
    """Load the files, by kind, that aren't loaded yet; return the audit row of each given file."""
    recorded = recorded_files(spark, root)
    new = {kind: rows.join(recorded.filter(F.col("kind") == kind), "source_file", "left_anti")
           for kind, rows in files.items()}
    if not all(rows.isEmpty() for rows in new.values()):
        load = uuid.uuid4().hex
        audits = [_load_kind(spark, rows, root, load, kind) for kind, rows in new.items()]
        audit = audits[0]
        for other in audits[1:]:
            audit = audit.unionByName(other)
        audit.write.parquet(os.path.join(root, "loads", f"load={load}"))
    given = [rows.select(F.lit(kind).alias("kind"), "source_file") for kind, rows in files.items()]
    wanted = given[0]
    for other in given[1:]:
        wanted = wanted.unionByName(other)
    return recorded_files(spark, root).drop("load").join(wanted, FILE, "left_semi")


def load_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all settlement and payment report files of a folder into new staged tables."""
    files = {"statement": spark.read.parquet(os.path.join(tables_dir, "settlement_files.parquet")),
             "payments": spark.read.parquet(os.path.join(tables_dir, "payment_files.parquet"))}
    return load_files(spark, files, new_run_dir(spark, "file-loads")).select(
        *FILE, "period", "scanned_rows", "staged_rows", "rejected_rows", "amount")
