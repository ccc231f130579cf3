"""Follow-up work after the close: unusual fees, refunds without an order and
orders that stay open.

All jobs are built from aggregates and equi-joins only, so they scale with
the statement and the ledger like the rest of the close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import FACILITATOR_TAX_COMPONENT, LEDGER_REFUND, MONEY
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.runs import period_ordinal
from ledgerloom.operators.customers import customer_code_of
from ledgerloom.operators.joins import unique_keys
from ledgerloom.operators.reconcile import component_lines, ledger_order_amounts, ledger_tax_amounts

RUN = ["period", "country"]
CENT = 0.01

# Refunds of one customer and amount are sorted in parts: by the first
# characters of the order id, and by this many lines of a ledger file.
ORDER_ID_PART, LINES_PART = 5, 10_000


def fee_anomalies(summary: DataFrame, fee_accounts: DataFrame, z_limit: float = 3.0,
                  min_history: int = 3) -> DataFrame:
    """Runs whose amount for a fee description deviates strongly from the
    same description's history in the same country.

    Each (run, description) total is compared with the mean and standard
    deviation of that description over the country's other periods
    (leave-one-out statistics computed from one aggregate per country and
    description, no window). A row is flagged when at least ``min_history``
    other periods exist and |z| exceeds ``z_limit``; a history without
    spread flags any different amount.
    """
    per_run = (summary.filter(~F.col("is_total"))
               .groupBy(*RUN, "amount_description")
               .agg(money_sum(F.col("amount")).alias("amount")))
    x = F.col("amount").cast("double")
    # Squares of large amounts would lose their cents in doubles, so sums are decimals.
    square = (F.col("amount") * F.col("amount")).cast("decimal(38,4)")
    stats = (per_run.groupBy("country", "amount_description")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(19,2)").alias("sx"),
                  F.sum(square).cast("decimal(38,4)").alias("sxx")))
    accounts = unique_keys(fee_accounts.select("amount_description", "account_id"), "amount_description", "fee_accounts")
    joined = per_run.join(stats, ["country", "amount_description"], "inner") \
        .join(accounts, "amount_description", "left")
    h = F.col("n") - 1
    rest = (F.col("sx") - F.col("amount")).cast("decimal(19,2)")
    mean = F.try_divide(rest.cast("double"), h)
    spread = (h.cast("decimal(9,0)") * (F.col("sxx") - square).cast("decimal(28,4)")).cast("decimal(38,4)") - rest * rest
    var = F.try_divide(spread.cast("double"), (h * (h - 1)).cast("double"))
    # A spread below a cent is none.
    std = F.when(var >= CENT * CENT, F.sqrt(var)).when(var.isNotNull(), 0.0)
    z = F.when(std > 0, (x - mean) / std)
    scored = joined.select(
        *RUN, "amount_description", "account_id", "amount",
        h.alias("history_periods"),
        F.when(h >= 1, mean).alias("history_mean"),
        F.when(h >= 2, std).alias("history_std"),
        z.alias("z_score"))
    flag = (F.col("history_periods") >= min_history) & (
        (F.abs(F.col("z_score")) > z_limit)
        | (F.col("z_score").isNull() & (F.col("history_std") == 0)
           & (F.abs(F.col("amount").cast("double") - F.col("history_mean")) >= CENT)))
    return scored.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def refunds_without_order(staged_payments: DataFrame, customer_codes: DataFrame) -> DataFrame:
    """Ledger customer refunds with no order id, with the customer's internal id."""
    codes = unique_keys(customer_codes.select("customer_code", "customer_internal_id"),
                        "customer_code", "customer_codes")
    refunds = staged_payments.filter(
        (F.col("type") == LEDGER_REFUND) & F.col("order_id").isNull()
        & F.col("amount").isNotNull() & F.col("name").isNotNull())
    return (refunds.withColumn("customer_code", customer_code_of(F.col("name")))
            .join(codes, "customer_code", "inner")
            .select("period", "source_file", "line_no", "name", "customer_internal_id",
                    "amount"))


def statement_refunds(lines_with_customers: DataFrame) -> DataFrame:
    """Per run and order: the amount refunded to the customer (the order
    components of Refund lines) and the customer."""
    refunds = component_lines(lines_with_customers).filter(
        (F.col("transaction_type") == "Refund") & F.col("customer_internal_id").isNotNull())
    return (refunds.groupBy(*RUN, "order_id", "customer_internal_id")
            .agg(money_sum(F.col("amount")).alias("amount")))


def refunds_not_booked(settled: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Statement refunds that no ledger refund with their order id accounts for.

    Each ledger refund accounts for one statement refund of its order: one of
    the same amount if there is any, otherwise the earliest that is left.
    """
    booked = staged_payments.filter(
        (F.col("type") == LEDGER_REFUND) & F.col("order_id").isNotNull() & F.col("amount").isNotNull())
    same = booked.groupBy("order_id", "amount").agg(F.count(F.lit(1)).alias("same"))
    total = booked.groupBy("order_id").agg(F.count(F.lit(1)).alias("total"))
    in_time = [period_ordinal(F.col("period")), F.col("country"), F.col("customer_internal_id")]
    place = F.row_number()
    exact = (settled.join(same, ["order_id", "amount"], "left").join(total, "order_id", "left")
             .withColumn("place", place.over(Window.partitionBy("order_id", "amount").orderBy(*in_time)))
             .withColumn("exact", F.col("place") <= F.coalesce("same", F.lit(0))))
    left = F.coalesce("total", F.lit(0)) - F.count_if("exact").over(Window.partitionBy("order_id"))
    return (exact.withColumn("left", left)
            .withColumn("place", place.over(Window.partitionBy("order_id", "exact").orderBy(*in_time)))
            .filter(~F.col("exact") & (F.col("place") > F.col("left"))).select(*settled.columns))


def _numbered(rows: DataFrame, key: list[str], part: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` numbered from 1 within each key, by ``part`` and then ``order``.

    Only the rows of one part are sorted together; the parts before it count
    as a whole. So a key with very many rows is spread over many tasks.
    """
    rows = rows.withColumn("part", part)
    before = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*key, "part").agg(F.count(F.lit(1)).alias("size")).select(
        *key, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*key, "part").orderBy(*order))
    return (rows.withColumn("place", place).join(parts, [*key, "part"])
            .withColumn(name, F.col("before") + F.col("place")).drop("part", "place", "before"))


def match_refunds_by_customer(ledger_refunds: DataFrame, settled: DataFrame) -> DataFrame:
    """Pair ledger refunds lacking an order id with statement refunds of the
    same customer and amount, settled in the same or an earlier period.

    In time order, each ledger refund takes the first statement refund that is
    left, if one was settled by then; so as many pairs as possible are found.
    The counts of each period tell how many ledger refunds found none so far
    (``late``), which moves all later ones down. That gives both sides a rank
    to join on.
    """
    key = ["customer_internal_id", "amount"]
    ordinal = period_ordinal(F.col("period"))
    statement = _numbered(
        settled.withColumn("ordinal", ordinal), key,
        F.struct("ordinal", "country", F.substring("order_id", 1, ORDER_ID_PART)), ["order_id"], "pair_rank",
    ).withColumnRenamed("period", "statement_period").drop("ordinal")
    booked = _numbered(
        ledger_refunds.withColumn("ordinal", ordinal), key,
        F.struct("ordinal", "source_file", F.floor(F.col("line_no") / LINES_PART)), ["line_no"], "n")
    periods = (booked.select(*key, "ordinal", F.lit(1).alias("booked"))
               .unionByName(settled.select(*key, ordinal.alias("ordinal"), F.lit(0).alias("booked")))
               .groupBy(*key, "ordinal").agg(F.sum("booked").alias("booked"), F.sum(1 - F.col("booked")).alias("settled")))
    by_period = Window.partitionBy(*key).orderBy("ordinal")
    so_far = by_period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = (periods.withColumns({"n_booked": F.sum("booked").over(so_far), "available": F.sum("settled").over(so_far)})
             .withColumn("late", F.greatest(F.lit(0), F.max(F.col("n_booked") - F.col("available")).over(so_far)))
             .select(*key, "ordinal", (F.col("n_booked") - F.col("late")).alias("pairs"),
                     F.coalesce(F.lag("late").over(by_period), F.lit(0)).alias("late_before")))
    paired = (booked.join(short, [*key, "ordinal"]).withColumn("pair_rank", F.col("n") - F.col("late_before"))
              .filter("pair_rank <= pairs"))
    return paired.join(statement, [*key, "pair_rank"]).select(
        F.col("period").alias("ledger_period"), "source_file", "line_no", "customer_internal_id",
        "amount", "statement_period", "country", "order_id")


def carry_forward_open_orders(staged_statement: DataFrame, staged_payments: DataFrame,
                              staged_order_lines: DataFrame, tolerance: int = 20) -> DataFrame:
    """Orders that still differ by more than the tolerance when all periods are
    taken together, with the months since their last settlement.

    Payments and refunds that came in another period than the sale clear here.
    An order settled in two countries is held against its ledger amounts in both.
    """
    lines = component_lines(staged_statement).withColumn("ordinal", period_ordinal(F.col("period")))
    withheld = (F.col("amount_description") == FACILITATOR_TAX_COMPONENT[0]) & (F.col("amount") != 0)
    orders = lines.groupBy("country", "order_id").agg(
        money_sum(F.col("amount")).alias("settled"), F.bool_or(withheld).alias("withheld"),
        F.min_by("period", "ordinal").alias("first_period"), F.max_by("period", "ordinal").alias("last_period"),
        F.max("ordinal").alias("last_ordinal"))
    by_order = ("order_id",)
    matched = (orders.join(ledger_order_amounts(staged_payments, by_order), "order_id", "left")
               .join(ledger_tax_amounts(staged_order_lines, by_order), "order_id", "left"))
    paid = F.coalesce(F.col("payment") + F.col("refund"), F.lit(0)).cast(MONEY)
    tax = F.when(F.col("withheld"), F.coalesce(F.col("tax_all"), F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
    latest = lines.agg(F.max("ordinal")).scalar()
    return (matched.withColumns({"paid": paid, "tax": tax})
            .withColumn("balance", (F.col("settled") - F.col("paid") + F.col("tax")).cast(MONEY))
            .filter(F.abs(F.col("balance")) > tolerance)
            .select("country", "order_id", "settled", "paid", "tax", "balance", "first_period", "last_period",
                    (latest - F.col("last_ordinal")).cast("long").alias("months_open")))
