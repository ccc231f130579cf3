"""The monthly close as a restartable batch job, and report publishing.

``run_close`` closes the runs that are not closed yet. It first records them as
an attempt, then writes one output table after the other into the attempt's
partition, then records the runs as complete, and last writes the import files
from the completed outputs. If it is stopped, the next call goes on with the
same attempt and the same runs, and writes only what isn't finished. Every try at
writing a table has a folder of its own, in which Spark puts a ``_SUCCESS`` file at
the end; folders without one are never read, and their import files never imported.
Nothing is deleted, and nothing finished is written again::

    <output>/attempt=A/try=T/period=P/country=C/...
    exports/attempt=A/<import file>/try=T/period=P/country=C/...
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import BAND_RED, JE1, JE2, ReconConfig
from ledgerloom.functions.runs import country_of, period_of
from ledgerloom.operators.journals import EXPORT_HEADERS
from ledgerloom.plans import versions
from ledgerloom.plans.close import MonthlyClose
from ledgerloom.plans.stage_store import StagedStatementStore
from ledgerloom.session import new_run_dir
from ledgerloom.sources.partitioned import finished_writes, read_finished, read_partitioned
from ledgerloom.sources.tables import InputTables

RUN = ["period", "country"]
COMPLETE, ATTEMPTS = "_runs_complete", "_attempts"
KEYS = ", period string, country string, attempt string"

# The outputs of a close, by the property of MonthlyClose that gives them.
OUTPUTS = ("staged_statement", "statement_rejects", "staged_order_lines", "order_line_rejects", "staged_payments",
           "payment_rejects", "reconcile_orders",
           "report_reasons", "missing_customer_ids", "fee_summary", "brand_fee_summary", "export_journals",
           "balance_check", "sum_check", "manual_rma_entries", "rma_upload")

# Ledger exports lie in folders of periods, so a part of these tables has few periods
# and is written as it is read. Other tables are first brought together by run.
LEDGER = ("staged_order_lines", "order_line_rejects", "staged_payments", "payment_rejects")
STATEMENT = ("staged_statement", "statement_rejects")

# Results of a close, in steps: those of one step don't need each other, so Spark can
# write them at the same time. Some are no outputs, but needed by several.
STEPS = (
    ("staged_statement", "statement_rejects", "staged_order_lines", "order_line_rejects", "staged_payments",
     "payment_rejects"),
    ("run_directory", "order_customers", "sku_dimensions", "fee_summary"),
    ("reconcile_orders", "missing_customer_ids", "brand_fee_summary"),
    ("post_payment_journal", "post_fee_journal", "report_reasons", "rma_candidates"),
    ("export_journals", "balance_check", "sum_check", "manual_rma_entries", "rma_upload"),
)


def _together(work: Callable[[str], None], names: Iterable[str]) -> None:
    """Do some work for all names at the same time."""
    with ThreadPoolExecutor() as pool:
        for done in [pool.submit(work, name) for name in names]:
            done.result()


def _finished(spark: SparkSession, path: str) -> bool:
    return bool(finished_writes(spark, os.path.join(path, "try=*")))


def _new_try(path: str) -> str:
    return os.path.join(path, f"try={uuid.uuid4().hex}")


def _runs(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The runs and attempts of a record, which may not exist yet."""
    return read_finished(spark, os.path.join(out_dir, table), "attempt=*/try=*", KEYS.removeprefix(", "))


def _record(runs: DataFrame, out_dir: str, table: str, attempt: str) -> None:
    runs.select(*RUN).write.parquet(_new_try(os.path.join(out_dir, table, f"attempt={attempt}")))


def read_output(spark: SparkSession, out_dir: str, table: str, columns: str) -> DataFrame:
    """Columns (a DDL string) of an output table, with the run, for completed runs."""
    data = read_finished(spark, os.path.join(out_dir, table), "attempt=*/try=*", columns + KEYS)
    return data.join(_runs(spark, out_dir, COMPLETE), RUN + ["attempt"], "left_semi")


def _files(tables: InputTables) -> DataFrame:
    """The statement's files, with the run that each belongs to."""
    path = F.col("source_file")
    return tables.settlement_lines.select(path).distinct().select(
        path, period_of(path).alias("period"), country_of(path).alias("country"))


def _of_runs(tables: InputTables, runs: DataFrame) -> InputTables:
    """The input tables with the statement lines of some runs only. The ledger
    stays whole: orders are paid and refunded in other periods too."""
    own = _files(tables).join(runs, RUN, "left_semi").select("source_file")
    tables.override("settlement_lines", tables.settlement_lines.join(own, "source_file", "left_semi"))
    return tables


def _open_attempt(spark: SparkSession, found: DataFrame, out_dir: str) -> tuple[str | None, DataFrame]:
    """The attempt to go on with and its runs; if none was stopped, a new one for
    the found runs that aren't closed."""
    done = _runs(spark, out_dir, COMPLETE)
    started = _runs(spark, out_dir, ATTEMPTS).join(done, "attempt", "left_anti")
    stopped = started.select("attempt").first()
    if stopped is None:
        attempt = uuid.uuid4().hex
        pending = found.join(done, RUN, "left_anti")
        if pending.isEmpty():
            return None, pending
        _record(pending, out_dir, ATTEMPTS, attempt)
    else:
        attempt = stopped["attempt"]
    return attempt, _runs(spark, out_dir, ATTEMPTS).filter(F.col("attempt") == attempt)


def write_journal_exports(export: DataFrame, path: str) -> None:
    """Ledger-import CSV files per run, journal and status, with display
    headers; JE1 sorted by account id as text, JE2 in posting order. Large runs
    are split over several files, whose names follow the order."""
    sort_key = F.when(F.col("journal") == JE1, F.col("account_id")).otherwise(
        F.concat_ws(" ", F.lpad(F.col("line_seq").cast("string"), 6, "0"), "position"))
    display = [F.col(c).cast("string").alias(h) for c, h in EXPORT_HEADERS]
    order = [*RUN, "journal", "status", "_sort", "memo"]
    (export.withColumn("_sort", sort_key).repartitionByRange(*order).sortWithinPartitions(*order)
     .select(*RUN, "journal", "status", *display)
     .write.partitionBy(*RUN, "journal", "status").option("header", True).csv(path))


def _write_csv(df: DataFrame, path: str, runs: DataFrame, headers: dict[str, str]) -> None:
    """CSV files per run, sorted by transaction. A run without rows gets a file
    with the headers only."""
    empty = runs.select(*RUN).join(df.select(*RUN).distinct(), RUN, "left_anti")
    # The folder isn't finished before the rows are written too.
    (empty.select(*RUN, *(F.lit(h).alias(h) for h in headers.values()))
     .write.partitionBy(*RUN).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path))
    order = [*RUN, "txn_internal_id"]
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .select(*RUN, *(F.col(c).alias(h) for c, h in headers.items()))
     .write.mode("append").partitionBy(*RUN).option("header", True).csv(path))


def write_manual_rmas(manual: DataFrame, path: str, runs: DataFrame) -> None:
    """The returns to raise by hand, per run."""
    _write_csv(manual, path, runs, {"txn_internal_id": "Sales Order : Internal ID", "order_id": "Marketplace Order ID",
                              "item": "Item", "grand_total": "Grand Total", "sale": "Sale", "credit": "Credit",
                              "delta": "Delta"})


def write_rma_upload(upload: DataFrame, path: str, runs: DataFrame) -> None:
    """The returns for bulk upload, per run."""
    _write_csv(upload, path, runs, {"txn_internal_id": "Sales Order : Internal ID", "fba_refund": "FBA Refund"})


# The import files, with the columns of the outputs that they are written from.
EXPORTS = {
    "export_journals": (lambda export, path, runs: write_journal_exports(export, path), ", ".join(
        ["journal string", "status string", "line_seq long", "position string",
         *(f"{c} {'decimal(18,2)' if c in ('dr', 'cr') else 'string'}" for c, _ in EXPORT_HEADERS)])),
    "manual_rma_entries": (write_manual_rmas, "txn_internal_id long, order_id string, item string, grand_total "
                           "decimal(18,2), sale decimal(18,2), credit decimal(18,2), delta decimal(18,2)"),
    "rma_upload": (write_rma_upload, "txn_internal_id long, fba_refund string"),
}


def run_close(spark: SparkSession, tables_dir: str, out_dir: str,
              config: ReconConfig | None = None,
              statement: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Close every pending run into ``out_dir`` and return one status row
    per completed run. With ``statement``, the staged lines and rejects of an
    earlier staging, the settlement lines aren't read. Lines of files outside the folders
    of periods and countries belong to no run and aren't closed."""
    tables = InputTables(spark, tables_dir)
    if statement is None:
        found = _files(tables).select(*RUN)
    else:
        found = statement[0].select(*RUN).union(statement[1].select(*RUN))
    attempt, runs = _open_attempt(spark, found.dropna().distinct(), out_dir)
    if attempt is not None:
        # A statement staged earlier is in parts by run already.
        in_place = LEDGER if statement is None else LEDGER + STATEMENT

        def store(df: DataFrame, name: str) -> DataFrame | None:
            """Write an output of this attempt, unless an earlier call has, and go on from there."""
            if name not in OUTPUTS:
                return None
            path = os.path.join(out_dir, name, f"attempt={attempt}")
            if not _finished(spark, path):
                # Ledger tables have a period but no country.
                keys = [c for c in RUN if c in df.columns]
                parts = df if name in in_place else df.hint("rebalance", *keys)
                parts.write.partitionBy(*keys).option("compression", "zstd").parquet(_new_try(path))
            return read_finished(spark, path, "try=*", df.schema)

        if statement is None:
            close = MonthlyClose(_of_runs(tables, runs), config, store=store)
        else:
            close = MonthlyClose(tables, config, store=store,
                                 statement=tuple(t.join(runs, RUN, "left_semi") for t in statement))
        if not close.validate_dimension_keys.isEmpty():
            raise ValueError("lookup tables have duplicate keys; see validate_dimension_keys")

        def finish(name: str) -> None:
            result = getattr(close, name)
            if name in OUTPUTS and not _finished(spark, os.path.join(out_dir, name, f"attempt={attempt}")):
                store(result, name)

        for step in STEPS:
            _together(finish, step)
        _record(runs, out_dir, COMPLETE, attempt)
    complete = _runs(spark, out_dir, COMPLETE)
    for row in complete.select("attempt").distinct().collect():
        closed = F.col("attempt") == row["attempt"]
        folder = os.path.join(out_dir, "exports", f"attempt={row['attempt']}")

        def export(table: str, closed=closed, folder=folder) -> None:
            write, columns = EXPORTS[table]
            if not _finished(spark, os.path.join(folder, table)):
                write(read_output(spark, out_dir, table, columns).filter(closed),
                      _new_try(os.path.join(folder, table)), complete.filter(closed))

        _together(export, EXPORTS)
        (journals,) = finished_writes(spark, os.path.join(folder, "export_journals", "try=*"))
        versions.record(complete.filter(closed), out_dir, journals, row["attempt"])
    return close_status(spark, out_dir)


def close_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per completed run: order counts, journal balance, overall
    sum-check difference and RMA count."""
    recon = read_output(spark, out_dir, "reconcile_orders", "band string").groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("recon_orders"),
        F.count_if(F.col("band") == BAND_RED).alias("red_orders"))
    balance = read_output(spark, out_dir, "balance_check", "journal string, balanced boolean").groupBy(*RUN).agg(
        F.bool_and(F.when(F.col("journal") == JE1, F.col("balanced"))).alias("je1_balanced"),
        F.bool_and(F.when(F.col("journal") == JE2, F.col("balanced"))).alias("je2_balanced"))
    checks = read_output(spark, out_dir, "sum_check", "overall_difference decimal(18,2)").drop("attempt")
    rma = read_output(spark, out_dir, "manual_rma_entries", "order_id string").groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("rma_orders"))
    runs = _runs(spark, out_dir, COMPLETE).select(*RUN).distinct()
    return (runs.join(recon, RUN, "left").join(balance, RUN, "left")
            .join(checks, RUN, "left").join(rma, RUN, "left")
            .select(*RUN,
                    F.coalesce("recon_orders", F.lit(0)).cast("long").alias("recon_orders"),
                    F.coalesce("red_orders", F.lit(0)).cast("long").alias("red_orders"),
                    "je1_balanced", "je2_balanced", "overall_difference",
                    F.coalesce("rma_orders", F.lit(0)).cast("long").alias("rma_orders")))


def close_period_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close every run of the tables in ``tables_dir`` into a new folder
    under the checkpoint root; returns the per-run status."""
    return run_close(spark, tables_dir, new_run_dir(spark, "close"))


def close_from_staged_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the settlement lines into a store of their own, then close every run
    from what was written there; returns the per-run status."""
    store = StagedStatementStore(spark, new_run_dir(spark, "staged-statement"))
    store.merge(InputTables(spark, tables_dir).settlement_lines)
    return run_close(spark, tables_dir, new_run_dir(spark, "close"), statement=store.current())


REPORTS = ("recon_summary", "red_deltas", "missing_customer_ids", "overall_fees", "brand_fees")


def publish_reports(close: MonthlyClose, out_dir: str) -> DataFrame:
    """Write the five report datasets of each run under ``out_dir`` and return an index of
    rows per run and report. Publishing a run again replaces its reports; read them
    with ``read_report``."""
    version = versions.new_version()
    folder = os.path.join(out_dir, "reports", f"version={version}")
    reports = {
        "recon_summary": close.reconcile_orders,
        "red_deltas": close.report_reasons,
        "missing_customer_ids": close.missing_customer_ids,
        "overall_fees": close.fee_summary,
        "brand_fees": close.brand_fee_summary,
    }
    for name, df in reports.items():
        df.write.partitionBy(*RUN).parquet(os.path.join(folder, name))
    versions.record(close.run_directory, out_dir, folder, version)
    counts = [read_report(close.tables.spark, out_dir, name, "").groupBy(*RUN)
              .agg(F.count(F.lit(1)).alias("rows")).withColumn("report", F.lit(name)) for name in REPORTS]
    index = counts[0]
    for c in counts[1:]:
        index = index.unionByName(c)
    return index.select(*RUN, "report", "rows")


def read_report(spark: SparkSession, out_dir: str, name: str, columns: str) -> DataFrame:
    """Columns (a DDL string) of a report, with the run, as published last for each run."""
    folders = versions.current(spark, out_dir)
    found = [read_partitioned(spark, os.path.join(r["folder"], name), (columns + KEYS.removesuffix(", attempt string"))
                              .removeprefix(", ")).withColumn("folder", F.lit(r["folder"]))
             for r in folders.select("folder").distinct().collect()]
    report = found[0]
    for f in found[1:]:
        report = report.unionByName(f)
    return report.join(folders, [*RUN, "folder"], "left_semi").drop("folder")


def publish_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    close = MonthlyClose.from_folder(spark, tables_dir)
    return publish_reports(close, new_run_dir(spark, "reports"))
