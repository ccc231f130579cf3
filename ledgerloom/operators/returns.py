"""Returns (RMAs) to raise for orders still missing a refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import LEDGER_CREDIT_MEMO, PRODUCT_ITEM_PREFIX, REASON_MISSING_REFUND

ORDER = ["period", "country", "order_id"]


def rma_candidates(recon: DataFrame, staged_order_lines: DataFrame) -> DataFrame:
    """Ledger product lines of Missing Refund orders that have no product
    credit memo yet, with the number of kept product lines per transaction.

    The orders are a semi-join filter on (period, order_id); orders with a
    credit memo are removed by an anti-join; the per-transaction count is a
    window over (period, txn_internal_id), a key that holds a handful of
    lines.
    """
    orders = (recon.filter(F.col("reason") == REASON_MISSING_REFUND)
              .select(*ORDER))
    lines = (staged_order_lines
             .filter(F.col("item").startswith(PRODUCT_ITEM_PREFIX) & F.col("order_id").isNotNull())
             .join(orders, ["period", "order_id"], "inner"))
    with_memo = (lines.filter(F.col("type") == LEDGER_CREDIT_MEMO)
                 .select("period", "country", "order_id").distinct())
    kept = lines.join(with_memo, ORDER, "left_anti")
    per_txn = Window.partitionBy("period", "txn_internal_id")
    return kept.select(
        "source_file", "line_no", "period", "country", "order_id", "txn_internal_id",
        "type", "item", "amount", F.count(F.lit(1)).over(per_txn).alias("line_count"))


def manual_rma_entries(candidates: DataFrame, recon: DataFrame) -> DataFrame:
    """One row per candidate order: its first candidate line (lowest
    transaction id, then file position) with the order's reconciled amounts."""
    first = (candidates.groupBy(*ORDER)
             .agg(F.min(F.struct("txn_internal_id", "source_file", "line_no", "item",
                                 "line_count")).alias("first")))
    amounts = recon.select(*ORDER, "grand_total", "sale", "credit", "delta")
    return (first.join(amounts, ORDER, "left")
            .select(*ORDER, F.col("first.txn_internal_id").alias("txn_internal_id"),
                    F.col("first.item").alias("item"),
                    F.col("first.line_count").alias("line_count"),
                    "grand_total", "sale", "credit", "delta"))


def rma_upload(candidates: DataFrame) -> DataFrame:
    """Single-line transactions whose refund can be raised by bulk upload."""
    return (candidates.filter(F.col("line_count") == 1)
            .select("period", "country", "txn_internal_id").distinct()
            .withColumn("fba_refund", F.lit("T")))
