"""The whole close: stops and restarts, empty outputs and import files."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import ReconConfig
from ledgerloom.plans import close_runs, journal_files
from ledgerloom.plans.close import MonthlyClose
from ledgerloom.plans.stage_store import StagedStatementStore
from ledgerloom.sources.partitioned import read_finished
from ledgerloom.sources.tables import TABLE_COLUMNS

FILE = "statements/Marketplace 04 - 2026/US/S1.txt"


def rows_of(name):
    """One paid order of a made-up month, a fee without an account and bad amounts in the ledger:
    no return, no missing customer."""
    line = (FILE, "S1", None, None, "Order", "O1", "ItemPrice", "Principal", "10.00", "2026-04-10", "AB100")
    columns = ("source_file", "settlement_id", "total_amount", "currency", "transaction_type", "order_id",
               "amount_type", "amount_description", "amount", "posted_date", "sku")
    return {
        "settlement_lines": [
            {"source_file": "no-period/S2.txt", "line_no": 2, "settlement_id": "S2", "amount": "1.00"},
            {"source_file": FILE, "line_no": 4, "settlement_id": "S1", "transaction_type": "other", "amount_type": "other",
             "amount_description": "Unknown fee", "amount": "-1.00"},
            {"source_file": FILE, "line_no": 2, "settlement_id": "S1", "total_amount": "10.00", "currency": "USD"},
            dict(zip(columns, line, strict=True)) | {"line_no": 3}],
        "ledger_order_lines": [
            {"txn_internal_id": 1, "source_file": "ledger/Marketplace 04 - 2026/o.csv", "line_no": 2, "order_id": "O1",
             "name": "C1 North", "type": "Sales Order", "item": "PRD1", "quantity": 1, "amount": "$10.00"},
            {"txn_internal_id": 2, "source_file": "ledger/Marketplace 04 - 2026/o.csv", "line_no": 3, "amount": "n/a"}],
        "ledger_payment_lines": [
            {"source_file": "ledger/Marketplace 04 - 2026/p.csv", "line_no": 7, "name": "Name", "type": "Type"},
            {"source_file": "ledger/Marketplace 04 - 2026/p.csv", "line_no": 8, "type": "Payment", "amount": "1O.00"}],
        "customer_codes": [{"customer_code": "C1", "customer_internal_id": "9001", "customer_name": "North"}],
        "run_countries": [{"country": "US", "country_name": "United States", "region_label": "US",
                           "recon_variant": "standard", "levy_account_id": "54"}],
    }.get(name, [])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clean-month"))
    for name, columns in TABLE_COLUMNS.items():
        longs = {"line_no", "txn_internal_id", "quantity"}
        schema = ", ".join(f"{c} {'long' if c in longs else 'string'}" for c in columns)
        rows = [tuple(r.get(c) for c in columns) for r in rows_of(name)]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def outputs(folder):
    """The lines of all finished import files, by kind and run."""
    found = {}
    for path in glob.glob(f"{folder}/exports/attempt=*/**/*.csv", recursive=True):
        written, kind, run = re.fullmatch(r"(.*/attempt=\w+/(\w+)/try=[\w-]+)/(.*)/[^/]+", path).groups()
        if not os.path.exists(f"{written}/_SUCCESS"):
            continue
        kind = f"{kind}/{run}"
        with open(path, encoding="utf-8") as file:
            found.setdefault(kind, []).extend(file.read().splitlines())
    return found


def test_a_stopped_close_goes_on(spark, tables, tmp_path, monkeypatch):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    expected = close_runs.run_close(spark, tables, whole).collect()
    assert [(r.period, r.country, r.recon_orders) for r in expected] == [("04.2026", "US", 1)]
    finished = close_runs._finished
    for stop_before in ("reconcile_orders", "sum_check", "exports"):
        def check(session, path, word=stop_before):
            if f"/{word}/" in path:
                # What a write leaves that was cut off; the file's content is made up for the test.
                left = f"{path}/try=cut-off/period=04.2026/country=US"
                os.makedirs(left)
                for ending in ("csv", "parquet"):
                    with open(f"{left}/part-0.{ending}", "w", encoding="utf-8") as file:
                        file.write("cut o")
                raise KeyboardInterrupt
            return finished(session, path)

        monkeypatch.setattr(close_runs, "_finished", check)
        with pytest.raises(KeyboardInterrupt):
            close_runs.run_close(spark, tables, stopped)
    monkeypatch.setattr(close_runs, "_finished", finished)
    for _ in range(2):  # a second call has nothing left to do
        assert close_runs.run_close(spark, tables, stopped).collect() == expected
        assert len(glob.glob(f"{stopped}/_attempts/attempt=*")) == 1
        assert len(glob.glob(f"{stopped}/staged_statement/attempt=*/try=*/_SUCCESS")) == 1
        assert outputs(stopped).keys() == outputs(whole).keys()
        assert all(len(v) == len(outputs(whole)[k]) for k, v in outputs(stopped).items())
    # No order misses a refund, so the files of returns hold headers only.
    assert outputs(whole)["rma_upload/period=04.2026/country=US"] == ["Sales Order : Internal ID,FBA Refund"]


def month(spark, tables):
    """A close of the month's own files."""
    close = MonthlyClose.from_folder(spark, tables)
    close.tables.override("settlement_lines", close.tables.settlement_lines.filter(F.col("source_file") == FILE))
    return close


def test_reports_without_rows(spark, tables, tmp_path):
    index = close_runs.publish_reports(month(spark, tables), str(tmp_path / "reports")).collect()
    assert ("US", "recon_summary", 1) in {(r.country, r.report, r.rows) for r in index}
    assert "missing_customer_ids" not in {r.report for r in index}


def test_publishing_reports_again_replaces_them(spark, tables, tmp_path):
    close, root = month(spark, tables), str(tmp_path / "reports")
    once = close_runs.publish_reports(close, root).collect()
    assert sorted(close_runs.publish_reports(close, root).collect()) == sorted(once)
    assert [r.order_id for r in close_runs.read_report(spark, root, "recon_summary", "order_id string").collect()] == ["O1"]


def test_rejects_and_corrected_files_of_a_close(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    close_runs.run_close(spark, tables, out)
    for name, amount in (("order_line_rejects", "n/a"), ("payment_rejects", "1O.00")):
        rejects = read_finished(spark, f"{out}/{name}", "attempt=*/try=*", "raw_amount string, period string")
        assert [tuple(r) for r in rejects.collect()] == [(amount, "04.2026")]

    (before,) = journal_files.files_to_import(spark, out).collect()
    lines = journal_files.correct_close(spark, tables, out)
    close_runs.run_close(spark, tables, out)  # has nothing left to do
    (after,) = journal_files.files_to_import(spark, out).collect()
    assert (before.period, before.country) == (after.period, after.country) == ("04.2026", "US")

    def imported(folder):
        return [line for path in glob.glob(f"{folder.removeprefix('file:')}/**/*.csv", recursive=True)
                for line in open(path, encoding="utf-8").read().splitlines()[1:]]

    assert len(imported(after.folder)) == len(imported(before.folder)) + 1 == lines.count()


def test_merging_twice_without_rejects(spark, tables, tmp_path):
    store = StagedStatementStore(spark, str(tmp_path / "store"))
    lines = spark.read.parquet(f"{tables}/settlement_lines.parquet")
    store.merge(lines)
    store.merge(lines)
    assert [t.count() for t in store.current()] == [3, 0]  # one line belongs to no run


def test_a_merge_reads_its_delivery_once(spark, tables, tmp_path):
    lines = spark.read.parquet(os.path.join(tables, "settlement_lines.parquet"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    store = StagedStatementStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        store.merge(lines.mapInArrow(counted, lines.schema))
    assert seen.value == 2 * lines.count()


def test_a_country_listed_twice_stops_the_close(spark, tables):
    close = MonthlyClose.from_folder(spark, tables, ReconConfig())
    countries = close.tables.run_countries
    close.tables.override("run_countries", countries.union(countries))
    with pytest.raises(Exception, match="duplicate country"):
        close.run_directory.collect()


def test_closing_from_a_staged_statement(spark, tables, tmp_path):
    store = StagedStatementStore(spark, str(tmp_path / "store"))
    store.merge(spark.read.parquet(f"{tables}/settlement_lines.parquet"))
    again, direct = str(tmp_path / "again"), str(tmp_path / "direct")
    status = close_runs.run_close(spark, tables, again, statement=store.current()).collect()
    assert status == close_runs.run_close(spark, tables, direct).collect()
    assert outputs(again) == outputs(direct)


def test_staged_lines_are_stored_compactly(spark, tables, tmp_path):
    root, out = str(tmp_path / "store"), str(tmp_path / "close")
    store = StagedStatementStore(spark, root)
    store.merge(MonthlyClose.from_folder(spark, tables).tables.settlement_lines)
    close_runs.run_close(spark, tables, out, statement=store.current())
    for folder in (f"{root}/staged", f"{out}/staged_statement", f"{out}/reconcile_orders"):
        files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
        assert files and all(f.endswith(".zstd.parquet") for f in files)
