"""Customer balances: overpayments that settle open orders, and lump payments that
cover several orders at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import MONEY
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.runs import period_start

ACCOUNT = ["customer_internal_id", "country"]
RUN_CUSTOMER = ["period", "country", "customer_internal_id"]
TOTAL = "decimal(38,2)"

# Amounts in cents up to which the sums of some bills are listed one by one.
LISTED_SUMS = 1 << 22


def in_ranges(df: DataFrame, order: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows dealt out in ranges of ``order``, with the number of their range (``part``).
    An account with very many rows takes several ranges."""
    return stage(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def with_running_totals(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add up columns within each account, in ``order``, over rows in ranges.
    ``totals`` maps the names of the totals to the columns."""
    parts = rows.groupBy(*ACCOUNT, "part").agg(*(F.sum(c).alias(f"_{name}") for name, c in totals.items()))
    before = Window.partitionBy(*ACCOUNT).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*ACCOUNT, "part", *(
        F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals))
    inside = Window.partitionBy(*ACCOUNT, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(parts, [*ACCOUNT, "part"]).withColumns({
        name: (F.sum(c).over(inside) + F.col(f"_{name}")).cast(TOTAL) for name, c in totals.items()})


def apply_overpayments(recon: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Let each customer's overpaid orders pay the oldest open ones, in parts.

    Surpluses and open amounts are laid end to end, each in the order of period and order
    id. Where a surplus and an open amount overlap, that part is applied. All ends together
    cut the line into pieces, and each piece belongs to the next surplus and the next
    open amount that end there or later.
    """
    order = ["day", "order_id"]
    rows = in_ranges(
        recon.filter("principal > 0 and delta <> 0").select(
            *ACCOUNT, "period", "order_id", period_start(F.col("period")).alias("day"),
            F.when(F.col("delta") < 0, -F.col("delta")).otherwise(0).alias("surplus"),
            F.when(F.col("delta") > 0, F.col("delta")).otherwise(0).alias("open")), [*ACCOUNT, *order], stage)
    ends = with_running_totals(rows, order, {"surplus_end": "surplus", "open_end": "open"})
    item = F.struct("period", "order_id", F.when(F.col("surplus") > 0, F.col("surplus_end"))
                    .otherwise(F.col("open_end")).alias("end"))
    pieces = in_ranges(ends.select(*ACCOUNT, item["end"].alias("end"),
                                   F.when(F.col("surplus") > 0, item).alias("payer"),
                                   F.when(F.col("open") > 0, item).alias("debt")), [*ACCOUNT, "end"], stage)

    # What the rows of a range don't tell is known from the ranges around it.
    def first(side: str) -> Column:
        return F.min_by(side, F.when(F.col(side).isNotNull(), F.col("end"))).alias(f"_{side}")

    parts = pieces.groupBy(*ACCOUNT, "part").agg(first("payer"), first("debt"), F.max("end").alias("_end"))
    by_part = Window.partitionBy(*ACCOUNT).orderBy("part")
    later = by_part.rowsBetween(1, Window.unboundedFollowing)
    parts = parts.select(*ACCOUNT, "part", F.lag("_end", 1).over(by_part).alias("_end"),
                         *(F.first(f"_{x}", ignorenulls=True).over(later).alias(f"_{x}") for x in ("payer", "debt")))
    inside = Window.partitionBy(*ACCOUNT, "part").orderBy("end")
    following = inside.rowsBetween(0, Window.unboundedFollowing)
    found = pieces.join(parts, [*ACCOUNT, "part"]).select(
        *ACCOUNT, "end", (F.col("end") - F.coalesce(F.lag("end", 1).over(inside), "_end", F.lit(0))).alias("applied"),
        *(F.coalesce(F.first(x, ignorenulls=True).over(following), f"_{x}").alias(x) for x in ("payer", "debt")))
    return found.filter("applied > 0 and payer is not null and debt is not null").select(
        *ACCOUNT, F.col("payer.period").alias("from_period"), F.col("payer.order_id").alias("from_order_id"),
        F.col("debt.period").alias("to_period"), F.col("debt.order_id").alias("to_order_id"),
        F.col("applied").cast(MONEY).alias("applied"), (F.col("debt.end") - F.col("end")).cast(MONEY).alias("left_open"))


def _listed(amounts: np.ndarray, copies: np.ndarray, target: int) -> np.ndarray | None:
    """How many copies of each amount add up to ``target``, by listing all sums up to it."""
    reached = np.zeros(target + 1, bool)
    reached[0] = True
    last = np.full(target + 1, -1, np.int32)
    bundles = []  # copies in bundles of 1, 2, 4, ... and the rest
    for i in np.flatnonzero(amounts <= target):
        left, size = int(min(copies[i], target // amounts[i])), 1
        while left and not reached[target]:
            size = min(size, left)
            step = int(amounts[i]) * size
            new = np.flatnonzero(reached[:len(reached) - step] & ~reached[step:]) + step
            last[new] = len(bundles)
            reached[new] = True
            bundles.append((i, size))
            left, size = left - size, 2 * size
    if not reached[target]:
        return None
    taken = np.zeros(len(amounts), np.int64)
    while target:
        i, size = bundles[last[target]]
        taken[i] += size
        target -= int(amounts[i]) * size
    return taken


def covered(amounts: np.ndarray, copies: np.ndarray, payment: int) -> np.ndarray | None:
    """How many of the ``copies`` of each positive amount add up to ``payment``, or None
    if no choice does. All are whole cents."""
    total = int(amounts @ copies)
    if not 0 <= payment <= total or payment % np.gcd.reduce(amounts):
        return None
    if payment > total - payment:  # fewer are left unpaid
        unpaid = covered(amounts, copies, total - payment)
        return None if unpaid is None else copies - unpaid
    # Most of a large payment is taken from the largest amounts, and only the rest
    # searched. That nearly always finds a choice; if not, all sums are listed.
    taken, left = np.zeros(len(amounts), np.int64), payment
    for i in np.argsort(-amounts, kind="stable"):
        taken[i] = min(copies[i], max(left - LISTED_SUMS // 2, 0) // amounts[i])
        left -= int(taken[i] * amounts[i])
    rest = _listed(amounts, copies - taken, left) if left <= LISTED_SUMS else None
    if rest is not None:
        return taken + rest
    return _listed(amounts, copies, payment) if taken.any() or left > LISTED_SUMS else None


def match_lump_payments(recon: DataFrame) -> DataFrame:
    """Find orders whose open amounts add up exactly to a customer's lump payment.

    Orders with a sale and a positive ``due`` are bills. All sales of a customer with two or
    more bills in a run count as one payment without order ids. ``matched`` tells whether
    some of the bills add up to it, and ``paid`` which (null if none do). Only the different
    amounts of a customer come together in one task, so one with very many orders is no burden.
    """
    due = (F.col("sale") + F.col("delta")).cast(MONEY)
    bills = (recon.filter("principal > 0").select(*RUN_CUSTOMER, "order_id", "sale", due.alias("due"))
             .filter("due > 0"))
    amounts = bills.groupBy(*RUN_CUSTOMER, "due").agg(F.count(F.lit(1)).alias("copies"), F.sum("sale").alias("sale"))
    lumps = amounts.groupBy(*RUN_CUSTOMER).agg(
        money_sum(F.col("sale")).alias("payment"), F.sum("copies").alias("bills"),
        F.sort_array(F.collect_list(F.struct((F.col("due") * 100).cast("long").alias("due"), "copies"))).alias("dues")
    ).filter("bills >= 2")

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paid = []
            for cents, dues, copies in zip(batch["cents"], batch["due_cents"], batch["copies"], strict=True):
                found = covered(np.array(dues, np.int64), np.array(copies, np.int64), int(cents))
                paid.append(None if found is None else found.tolist())
            yield batch[[*RUN_CUSTOMER, "payment", "due_cents"]].assign(paid=paid)

    solved = lumps.select(*RUN_CUSTOMER, "payment", (F.col("payment") * 100).cast("long").alias("cents"),
                          F.col("dues.due").alias("due_cents"), F.col("dues.copies").alias("copies")).mapInPandas(
        settle, "period string, country string, customer_internal_id string, payment decimal(18,2), "
                "due_cents array<long>, paid array<long>")
    # Of bills with equal amounts, the first by order id are paid.
    counts = solved.select(*RUN_CUSTOMER, "payment", F.col("paid").isNotNull().alias("matched"), F.posexplode("due_cents")
                           .alias("_i", "_due"), "paid").select(
        *RUN_CUSTOMER, "payment", "matched", (F.col("_due").cast("decimal(18,0)") / 100).cast(MONEY).alias("due"), F.get("paid", "_i").alias("_paid"))
    turn = F.row_number().over(Window.partitionBy(*RUN_CUSTOMER, "due").orderBy("order_id"))
    return (bills.withColumn("_turn", turn).join(counts, [*RUN_CUSTOMER, "due"])
            .select("period", "country", "order_id", "customer_internal_id", "payment", "due", "matched",
                    (F.col("_turn") <= F.col("_paid")).alias("paid")))
