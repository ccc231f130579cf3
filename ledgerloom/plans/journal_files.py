"""Journal files for the ledger import, in versions that replace each other.

A close publishes the journals that it writes in its output folder. Journals published
there later, such as those with the sum-check difference posted, replace them run by run
(see ``versions``). Import only what ``files_to_import`` names: it has one folder for
each run.

Journals that the ledger has imported already can't be replaced. If late report
files change them, ``post_restatement`` gives the difference to post.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import ReconConfig
from ledgerloom.operators.journals import restatement_entries
from ledgerloom.plans import versions
from ledgerloom.plans.close import MonthlyClose
from ledgerloom.plans.close_runs import OUTPUTS, read_output, write_journal_exports
from ledgerloom.session import new_run_dir
from ledgerloom.sources.partitioned import read_partitioned
from ledgerloom.sources.tables import InputTables

RUN = ["period", "country"]


def publish(export: DataFrame, root: str) -> None:
    """Write the journals of some runs as the latest version of their files."""
    version = versions.new_version()
    folder = os.path.join(root, "journals", f"version={version}")
    write_journal_exports(export, folder)
    versions.record(export, root, folder, version)


def files_to_import(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the folder that holds its current journal files."""
    return versions.current(spark, root).select(*RUN, F.concat(
        "folder", F.lit("/period="), "period", F.lit("/country="), "country").alias("folder"))


def correct_close(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Post the sum-check differences of a finished close and replace the import files
    of the runs that change; returns their journal lines. The close's outputs are read, not
    computed again."""
    def finished(df: DataFrame, name: str) -> DataFrame | None:
        if name not in OUTPUTS or "country" not in df.columns:  # each attempt has staged the whole ledger
            return None
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name not in RUN)
        return read_output(spark, out_dir, name, columns).select(*df.columns)

    close = MonthlyClose(InputTables(spark, tables_dir), ReconConfig(correct_sum_check=True), store=finished)
    changed = close.correct_sum_check.filter("corrected_journal is not null").select(*RUN)
    export = close.stage(close.export_journals.join(changed, RUN, "left_semi"), "corrected_export")
    publish(export, out_dir)
    return export


def publish_corrected_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both journals of every run with the sum-check difference posted;
    returns their lines."""
    export = MonthlyClose.from_folder(spark, tables_dir, ReconConfig(correct_sum_check=True)).export_journals
    publish(export, os.path.join(new_run_dir(spark, "journals"), "import"))
    return export.drop("line_role", "order_id", "line_seq", "position")


def post_restatement(imported: DataFrame, restated: DataFrame) -> DataFrame:
    """Write the entries that turn the imported journals into the restated ones,
    partitioned by run, and return them."""
    entries = restatement_entries(imported, restated)
    path = new_run_dir(entries.sparkSession, "restatement")
    entries.hint("rebalance", *RUN).write.partitionBy(*RUN).parquet(path)
    return read_partitioned(entries.sparkSession, path, entries.schema).select(*entries.columns)
