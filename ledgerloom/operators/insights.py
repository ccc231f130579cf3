"""Monitoring and follow-up views over staged and reconciled data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    BAND_MATCHED,
    BAND_RED,
    BAND_WHITE,
    LEDGER_PAYMENT,
    LEDGER_SALES_ORDER,
    MONEY,
)
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.runs import period_ordinal, period_start
from ledgerloom.operators.ranking import dense_rank_desc

RUN = ["period", "country"]


def band_trend_by_country(recon: DataFrame) -> DataFrame:
    """Per run: orders per band, red exposure and the red share."""
    band = F.col("band")
    counts = recon.groupBy("country", "period").agg(
        F.count_if(band == BAND_MATCHED).alias("matched_orders"),
        F.count_if(band == BAND_WHITE).alias("white_orders"),
        F.count_if(band == BAND_RED).alias("red_orders"),
        money_sum(F.when(band == BAND_RED, F.abs(F.col("delta")))).alias("red_abs_delta"),
        F.count(F.lit(1)).alias("_orders"))
    return counts.withColumn(
        "red_share", (F.col("red_orders") / F.col("_orders")).cast("double")).drop("_orders")


def customer_red_exposure(recon: DataFrame) -> DataFrame:
    """Customers ranked by the absolute red differences across all runs
    (dense rank, ties sharing a rank), ranked without a single-task window."""
    per_customer = (recon.filter(F.col("band") == BAND_RED)
                    .groupBy("customer_internal_id")
                    .agg(F.count(F.lit(1)).alias("red_orders"),
                         money_sum(F.col("delta")).alias("red_delta_sum"),
                         money_sum(F.abs(F.col("delta"))).alias("red_abs_delta"),
                         F.count_distinct("period", "country").alias("runs")))
    return dense_rank_desc(per_customer, "red_abs_delta", "rank").select(
        "customer_internal_id", "red_orders", "red_delta_sum", "red_abs_delta", "runs", "rank")


def duplicate_ledger_payments(staged_payments: DataFrame) -> DataFrame:
    """Orders paid more than once in a period."""
    return (staged_payments
            .filter((F.col("type") == LEDGER_PAYMENT) & F.col("order_id").isNotNull())
            .groupBy("period", "order_id")
            .agg(F.count(F.lit(1)).alias("payment_lines"),
                 money_sum(F.col("amount")).alias("payment_total"),
                 F.count_distinct("amount").alias("distinct_amounts"))
            .filter(F.col("payment_lines") >= 2))


def ledger_only_orders(staged_order_lines: DataFrame, staged_statement: DataFrame) -> DataFrame:
    """Ledger sales orders of a period that no statement line of that period
    mentions (anti-join on (period, order_id))."""
    settled = (staged_statement.filter(F.col("order_id").isNotNull())
               .select("period", "order_id").distinct())
    return (staged_order_lines
            .filter((F.col("type") == LEDGER_SALES_ORDER) & F.col("order_id").isNotNull())
            .groupBy("period", "order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 money_sum(F.col("amount")).alias("sales_order_amount"))
            .join(settled, ["period", "order_id"], "left_anti"))


def settlement_payout_gap(staged_statement: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per settlement: reported payout against the sum of its parsed lines."""
    totals = staged_statement.groupBy("settlement_id").agg(
        F.first("period", ignorenulls=True).alias("period"),
        F.first("country", ignorenulls=True).alias("country"),
        F.sum("total_amount").cast(MONEY).alias("payout"),
        F.sum("amount").cast(MONEY).alias("line_sum"))
    rejected = rejects.groupBy("settlement_id").agg(F.count(F.lit(1)).alias("rejected_lines"))
    return (totals.join(rejected, "settlement_id", "left")
            .select("settlement_id", "period", "country", "payout", "line_sum",
                    (F.col("payout") - F.col("line_sum")).cast(MONEY).alias("gap"),
                    F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("long")
                    .alias("rejected_lines")))


def posted_date(c: Column) -> Column:
    """A posted date in 'YYYY-MM-DD' or 'DD.MM.YYYY'; anything else is null."""
    return (F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(c, "dd.MM.yyyy")))


def late_postings(staged_statement: DataFrame) -> DataFrame:
    """Per run: lines posted before the run's period began."""
    late = staged_statement.filter(
        F.col("amount").isNotNull()
        & (posted_date(F.col("posted_date")) < period_start(F.col("period"))))
    return late.groupBy(*RUN).agg(F.count(F.lit(1)).alias("late_lines"),
                                  money_sum(F.col("amount")).alias("late_amount"))


def cross_period_refunds(staged_statement: DataFrame) -> DataFrame:
    """Refund-only orders of a run with the latest earlier period of the same
    country in which the order was sold.

    Both sides are reduced to one row per (run, order) first; the join is an
    equi-join on (country, order_id), so an order meets only its own runs.
    """
    lines = staged_statement.filter(F.col("order_id").isNotNull() & F.col("amount").isNotNull())
    kind = F.col("transaction_type")
    per_run = lines.groupBy("period", "country", "order_id").agg(
        F.bool_or(kind == "Refund").alias("has_refund"),
        F.bool_or(kind == "Order").alias("has_order"),
        money_sum(F.when(kind == "Refund", F.col("amount"))).alias("refund_amount"))
    refunds = per_run.filter(F.col("has_refund") & ~F.col("has_order"))
    sales = (per_run.filter(F.col("has_order"))
             .select("country", "order_id", F.col("period").alias("sale_period")))
    joined = refunds.join(sales, ["country", "order_id"], "left").withColumn(
        "sale_period", F.when(period_ordinal(F.col("sale_period")) < period_ordinal(F.col("period")),
                              F.col("sale_period")))
    return joined.groupBy("period", "country", "order_id", "refund_amount").agg(
        F.max_by("sale_period", period_ordinal(F.col("sale_period"))).alias("sale_period")
    ).select("period", "country", "order_id", "refund_amount", "sale_period")


def approx_distinct_orders_per_run(staged_statement: DataFrame) -> DataFrame:
    """Distinct orders and raw SKUs per run, as doubles for dashboards.

    The counts are exact: a sketch with a 1% standard error still strays past
    a 5% bound on some runs, while Spark plans an exact distinct count as a
    two-phase aggregate that de-duplicates (run, value) pairs map-side, so
    its shuffle grows only with the number of distinct values.
    """
    return staged_statement.groupBy(*RUN).agg(
        F.count_distinct("order_id").cast("double").alias("approx_orders"),
        F.count_distinct("sku").cast("double").alias("approx_skus"))


def approx_delta_quantiles(recon: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: median, 90th and 99th percentile of |delta| of unmatched
    orders from Greenwald-Khanna summaries (rank error about n/accuracy)."""
    unmatched = recon.filter(F.col("band").isin(BAND_WHITE, BAND_RED)) \
        .withColumn("abs_delta", F.abs(F.col("delta")))
    q = F.percentile_approx("abs_delta", [0.5, 0.9, 0.99], accuracy)
    return unmatched.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *RUN, "n", *[F.col("q")[i].cast(MONEY).alias(name)
                     for i, name in enumerate(["p50", "p90", "p99"])])


def approx_heavy_skus(staged_statement: DataFrame, share: float = 0.01) -> DataFrame:
    """Raw SKUs on more than ``share`` of their run's lines.

    Counts per (run, sku) come from a hash aggregate whose map-side combine
    folds a hot SKU before the shuffle, so the counts are exact at the cost
    of one partial aggregate.
    """
    lines = staged_statement.groupBy(*RUN, "sku").agg(F.count(F.lit(1)).alias("approx_lines"))
    run_lines = lines.groupBy(*RUN).agg(F.sum("approx_lines").alias("n"))
    # Both sides read the same counts. A filter on the SKU itself would be moved below
    # them on one side only, and the statement would be staged twice.
    listed = F.when(F.col("sku").isNotNull(), F.col("approx_lines"))
    return (lines.join(run_lines, RUN, "inner")
            .filter(listed > F.col("n") * share)
            .select(*RUN, "sku", "approx_lines"))
