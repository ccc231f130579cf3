"""Streams over several files, with lines delivered again and a stop in between."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import reconcile, staging
from ledgerloom.operators.customers import missing_name_customer_id
from ledgerloom.plans.close import MonthlyClose
from ledgerloom.streaming import settlements, unpaid


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture
def deliveries(spark, data_dir, tmp_path):
    """The folder of arriving files, a function that delivers third 0, 1 or 2 of the
    lines, and all lines. Each delivery repeats a part of the one before."""
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "settlement_lines.parquet"))
    folder = str(tmp_path / "arriving")

    def deliver(third):
        part = lines.filter(f"line_no % 3 = {third} OR (line_no % 3 = {third - 1} AND line_no % 2 = 0)")
        part.coalesce(1).write.mode("append").parquet(folder)

    return folder, deliver, lines


def test_staging_goes_on_after_a_stop(spark, deliveries, tmp_path, monkeypatch):
    folder, deliver, lines = deliveries
    out = str(tmp_path / "out")
    deliver(0)
    settlements.stage_stream(spark, folder, out)
    deliver(1)
    deliver(2)
    # The second start is stopped while it runs.
    monkeypatch.setattr(settlements, "_run", lambda writer, checkpoint: writer.option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().stop())
    settlements.stage_stream(spark, folder, out)
    monkeypatch.undo()
    staged, rejects = settlements.stage_stream(spark, folder, out)
    expected = staging.stage_settlement_lines(lines)
    assert rows(staged) == rows(expected[0])
    assert rows(rejects) == rows(expected[1]) != []


def test_a_backlog_is_read_at_once(spark, deliveries, tmp_path):
    folder, deliver, lines = deliveries
    for third in range(3):
        deliver(third)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.unset(provider)
    try:
        settlements.settlement_payouts_stream(spark, folder, str(tmp_path / "out"))
        assert "RocksDB" not in (spark.conf.get(provider, None) or "")
    finally:
        spark.conf.set(provider, before)
    checkpoint = tmp_path / "out" / "_checkpoints" / "payouts"
    assert [f.name for f in (checkpoint / "commits").iterdir() if f.name.isdigit()] == ["0"]
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()


def test_each_report_is_staged_into_one_file(spark, deliveries, tmp_path):
    folder, deliver, _ = deliveries
    deliver(0)
    staged, _ = settlements.stage_stream(spark, folder, str(tmp_path / "out"))
    files = staged.select("source_file", F.input_file_name().alias("file")).distinct()
    assert files.count() == staged.select("source_file").distinct().count() > 1


@pytest.fixture
def keys_kept(monkeypatch):
    """A function that tells how many line keys the streams of a test have kept so far."""
    queries, run = [], settlements._run

    def recorded(writer, checkpoint):
        queries.append(run(writer, checkpoint))
        return queries[-1]

    for module in (settlements, unpaid):
        monkeypatch.setattr(module, "_run", recorded)
    return lambda: sum(s.numRowsUpdated for q in queries for p in q.recentProgress
                       for s in p.stateOperators if s.operatorName == "dedupe")


def test_only_keys_of_order_components_are_kept(spark, deliveries, data_dir, tmp_path, keys_kept):
    folder, deliver, lines = deliveries
    for third in range(3):
        deliver(third)
    close = MonthlyClose.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    settlements.order_recon_stream(spark, folder, str(tmp_path / "out"), close.order_customers,
                                   missing_name_customer_id(close.tables.customer_codes),
                                   close.ledger_order_amounts, close.ledger_tax_amounts)
    components = reconcile.component_lines(staging.stage_settlement_lines(lines)[0]).count()
    assert 0 < keys_kept() == components < lines.distinct().count()


def test_only_keys_of_priced_sales_are_kept(spark, deliveries, data_dir, tmp_path, keys_kept):
    folder, deliver, lines = deliveries
    for third in range(3):
        deliver(third)
    unpaid.unpaid_orders_stream(spark, folder, os.path.join(data_dir, "sf0.001", "ledger_payment_lines.parquet"),
                                str(tmp_path / "out"))
    sales = staging.stage_settlement_lines(lines)[0].filter(
        "transaction_type = 'Order' AND amount_description = 'Principal'")
    assert 0 < keys_kept() <= sales.count()


def test_orders_change_as_files_arrive(spark, deliveries, data_dir, tmp_path):
    folder, deliver, _ = deliveries
    close = MonthlyClose.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    ledger = (close.order_customers, missing_name_customer_id(close.tables.customer_codes),
              close.stage(close.ledger_order_amounts), close.stage(close.ledger_tax_amounts))
    for third in range(3):
        deliver(third)
        current = settlements.order_recon_stream(spark, folder, str(tmp_path / "out"), *ledger)
    assert rows(current) == rows(close.reconcile_orders, *current.columns)


def test_unpaid_orders_come_and_go(spark, tmp_path):
    # Made-up lines. Each step delivers some, and lists the unpaid orders after it.
    def sale(line, order, day, amount="10.00", kind="Order"):
        return ("statements/Marketplace 01 - 2026/US/1.txt", line, "1", None, None, kind, order, "ItemPrice", "Principal",
                amount, day, None)

    def booked(line, order, day, name="C1 One", kind="Payment"):
        return ("ledger/Marketplace 01 - 2026/p.csv", line, name, order, kind, "10.00", None, day)

    steps = [
        ([sale(2, "a", "2026-01-01"), sale(3, "b", "02.01.2026"), sale(4, "c", "soon")], [booked(1, "a", "1/2/2026")], []),
        # Time passes. The early line of the report lies before its header, so it pays nothing.
        ([sale(5, None, "2026-02-01", kind="ServiceFee"), sale(2, "a", "2026-01-01")],
         [booked(7, None, None, "Name", "Type"), booked(8, "b", "01/30/2026")], ["a", "b"]),
        # A late line shows that b was paid in time; a second sale of a isn't due yet.
        ([sale(6, "a", "2026-01-25", "5.00")], [booked(9, "b", "1/16/2026")], []),
        ([sale(7, None, "2026-03-01")], [booked(10, "a", "2/9/2026"), booked(11, "a", "2/30/2026")], ["a"])]
    columns = ("source_file string, line_no long, settlement_id string, total_amount string, currency string, "
               "transaction_type string, order_id string, amount_type string, amount_description string, amount string, "
               "posted_date string, sku string")
    titles = ("source_file string, line_no long, name string, memo string, type string, amount string, "
              "account_internal_id string, date string")
    statement, payments = str(tmp_path / "statement"), str(tmp_path / "payments")
    for lines, ledger, expected in steps:
        spark.createDataFrame(lines, columns).coalesce(1).write.mode("append").parquet(statement)
        spark.createDataFrame(ledger, titles).coalesce(1).write.mode("append").parquet(payments)
        found = unpaid.unpaid_orders_stream(spark, statement, payments, str(tmp_path / "out"))
        assert sorted(r.order_id for r in found.collect()) == expected
    row = found.first()
    assert [str(x) for x in row] == ["a", "2026-01-25", "2026-02-08", "2026-02-09", "15.00"]
