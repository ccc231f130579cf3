"""Orders without a payment, kept current while statement and ledger lines arrive.

Two queries run, each with its own checkpoint. One sums the sales of every order and
appends a new version of each order that a batch changes. The other appends the dated
lines of payment reports as they come, since a report's header, which tells where its
data start, may arrive after them. The list of unpaid orders is a view of both tables:
an order enters it as time passes and leaves it as soon as a late line shows that it was
paid in time, or sold later. A batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import money_sum
from ledgerloom.operators import staging
from ledgerloom.operators.insights import posted_date
from ledgerloom.sources.partitioned import read_partitioned
from ledgerloom.sources.tables import LEDGER_PAYMENT_COLUMNS, SETTLEMENT_COLUMNS
from ledgerloom.streaming.settlements import (KEY, _append_versions, _run, latest_versions, read_table_stream,
                                              staged_lines)


def ledger_date(c: Column) -> Column:
    """A ledger date in 'M/D/YYYY', with or without leading zeros; anything else is null."""
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "M/d/yyyy"))


def _sales(staged: DataFrame) -> DataFrame:
    """Per order: when it was sold last, for how much, and the latest date of any line.
    Lines without an order only have a latest date. Lines may come again: only those
    with an amount to add up have to be counted once."""
    sold = F.col("transaction_type") == "Order"
    lines = staged.withColumn("day", posted_date(F.col("posted_date"))).filter("day is not null").select(
        *KEY, "order_id", "transaction_type", "amount_description", "amount", "day")
    priced = F.coalesce(sold & (F.col("amount_description") == "Principal"), F.lit(False))
    once = lines.filter(priced).dropDuplicates(KEY).unionByName(lines.filter(~priced))
    return once.groupBy("order_id").agg(
        F.max(F.when(sold, F.col("day"))).alias("sale_date"),
        money_sum(F.when(sold & (F.col("amount_description") == "Principal"), F.col("amount"))).alias("principal"),
        F.max("day").alias("latest"))


def unpaid_orders_stream(spark: SparkSession, statement: str, payments: str, out_dir: str,
                         days: int = 14, files_per_batch: int | None = None) -> DataFrame:
    """Read what has arrived in the tables ``statement`` and ``payments``, and list the
    orders that had no payment ``days`` days after their sale.

    Today is the latest date on any line so far. Lines without a readable date are
    ignored. Rerunning with the same ``out_dir`` continues from the checkpoints.
    """
    staged = staged_lines(read_table_stream(spark, statement, SETTLEMENT_COLUMNS, files_per_batch))
    sales, sink = _sales(staged), os.path.join(out_dir, "sales")
    _run(sales.writeStream.outputMode("update").foreachBatch(_append_versions(sink)),
         os.path.join(out_dir, "_checkpoints", "sales"))

    reports = read_table_stream(spark, payments, LEDGER_PAYMENT_COLUMNS, files_per_batch)
    dated = reports.filter(staging.is_payment_header() | ledger_date(F.col("date")).isNotNull())
    path = os.path.join(out_dir, "payments")
    _run(dated.writeStream.format("parquet").outputMode("append").option("path", path),
         os.path.join(out_dir, "_checkpoints", "payments"))
    booked = (staging.stage_ledger_payment_lines(read_partitioned(spark, path, reports.schema))[0]
              .withColumn("day", ledger_date(F.col("date"))).filter("day is not null"))

    # Versions only grow later, so all of them can be searched for the latest date.
    versions = read_partitioned(spark, sink, sales.schema)
    today = versions.select("latest").unionByName(booked.select(F.col("day").alias("latest"))).agg(F.max("latest")).first()[0]
    paid = booked.filter("type = 'Payment'").groupBy("order_id").agg(F.min("day").alias("paid_date"))
    return (latest_versions(spark, sink, ["order_id"], sales.schema)
            .filter("order_id is not null and sale_date is not null")
            .withColumn("due_date", F.date_add("sale_date", days))
            .filter(F.col("due_date") < F.lit(today))
            .join(paid, "order_id", "left")
            .filter("paid_date is null or paid_date > due_date")
            .select("order_id", "sale_date", "due_date", "paid_date", "principal"))
