"""Fee summaries and the fee journal's postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    ACCOUNT_FULFILLMENT,
    ACCOUNT_REVENUE,
    BRAND_FEE_DESCRIPTIONS,
    CLAWBACK,
    CLAWBACK_DESCRIPTIONS,
    COMMISSION,
    FACILITATOR_TAX_COMPONENT,
    FULFILLMENT_FEE,
    MONEY,
    ORDER_COMPONENTS,
    REIMBURSEMENT,
    TARGET_1_AMOUNT_TYPES,
)
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.postings import zero, signed_to_dr_cr
from ledgerloom.operators.joins import unique_keys
from ledgerloom.operators.reconcile import is_facilitator_country

RUN = ["period", "country"]
FEE_KEYS = ["amount_type", "transaction_type", "amount_description"]


def fee_summary(staged_statement: DataFrame) -> DataFrame:
    """Per run: sums by amount type, transaction type and description, plus a
    run total row (is_total true, keys null).

    One grouping-sets aggregate computes both levels with partial
    aggregation; lines with a null key (summary rows) are left out.
    """
    keyed = staged_statement.filter(
        F.col("amount_type").isNotNull() & F.col("transaction_type").isNotNull()
        & F.col("amount_description").isNotNull())
    summary = keyed.groupingSets([RUN + FEE_KEYS, RUN], *RUN, *FEE_KEYS).agg(
        money_sum(F.col("amount")).alias("amount"), F.grouping_id().alias("_gid"))
    return summary.select(
        *RUN, *FEE_KEYS, (F.col("_gid") != 0).alias("is_total"), "amount")


def amount_type_totals(summary: DataFrame) -> DataFrame:
    return (summary.filter(~F.col("is_total"))
            .groupBy(*RUN, "amount_type")
            .agg(money_sum(F.col("amount")).alias("amount")))


def statement_targets(type_totals: DataFrame) -> DataFrame:
    """Per run: target_1 (item price and promotion), target_2 (all other
    amount types) and their sum."""
    first = F.col("amount_type").isin(*TARGET_1_AMOUNT_TYPES)
    targets = type_totals.groupBy(*RUN).agg(
        money_sum(F.when(first, F.col("amount"))).alias("target_1"),
        money_sum(F.when(~first, F.col("amount"))).alias("target_2"))
    return targets.withColumn(
        "overall", (F.col("target_1") + F.col("target_2")).cast(MONEY))


def unmapped_fees(staged_statement: DataFrame, fee_accounts: DataFrame) -> DataFrame:
    """Per run: descriptions without a ledger account, with their summed
    amount; order components (reconciled elsewhere) are flagged."""
    mapped = fee_accounts.select("amount_description").distinct()
    desc = F.col("amount_description")
    component = desc.isin(*[d for d, _ in ORDER_COMPONENTS]) | (
        (desc == FACILITATOR_TAX_COMPONENT[0]) & is_facilitator_country(F.col("country")))
    return (staged_statement.filter(desc.isNotNull())
            .join(mapped, "amount_description", "left_anti")
            .groupBy(*RUN, "amount_description")
            .agg(money_sum(F.col("amount")).alias("amount"))
            .select(*RUN, "amount_description",
                    F.coalesce(component, F.lit(False)).alias("is_order_component"),
                    "amount"))


def clawback_lines(staged_statement: DataFrame) -> DataFrame:
    return staged_statement.filter(F.col("amount_description").isin(*CLAWBACK_DESCRIPTIONS))


def clawback_breakdown(lines_with_dims: DataFrame) -> DataFrame:
    return lines_with_dims.select(
        "source_file", "line_no", *RUN, "order_id", "amount_description", "amount",
        "customer_internal_id", "product", "brand", "product_type")


def brand_fee_postings(brand_summary: DataFrame, brand_routes: DataFrame,
                       labels: DataFrame) -> DataFrame:
    """Two debit lines per routed brand and run: commission to the brand's
    route account, fulfillment to the freight account. Unrouted brands get
    no posting; zero amounts are still posted."""
    routes = (unique_keys(brand_routes, "brand", "brand_routes")
                                .withColumnRenamed("account_id", "route_account_id"))
    routed = (brand_summary.filter(~F.col("is_total"))
              .join(routes, "brand", "inner")
              .join(labels, RUN, "inner"))
    lines = F.array(
        F.struct(F.lit("commission").alias("line_role"),
                 F.col("route_account_id").alias("account_id"),
                 F.abs(F.col("commission")).cast(MONEY).alias("dr"),
                 F.concat(F.lit(COMMISSION + " - "), F.col("period_label")).alias("memo")),
        F.struct(F.lit("fulfillment").alias("line_role"),
                 F.lit(ACCOUNT_FULFILLMENT).alias("account_id"),
                 F.abs(F.col("fulfillment")).cast(MONEY).alias("dr"),
                 F.concat(F.lit(FULFILLMENT_FEE + " - "), F.col("period_label")).alias("memo")))
    return (routed.select(*RUN, "brand", F.inline(lines))
            .select(*RUN, "line_role", "brand", "account_id", "dr",
                    zero().alias("cr"), "memo"))


def clawback_postings(breakdown: DataFrame, labels: DataFrame) -> DataFrame:
    """One revenue line per clawback (debit) or reimbursement (credit)."""
    amount = F.coalesce(F.abs(F.col("amount")), F.lit(0)).cast(MONEY)
    is_clawback = F.col("amount_description") == CLAWBACK
    memo = F.concat_ws(" - ", F.col("amount_description"), F.col("period_label"),
                       F.col("order_id"))
    return (breakdown.join(labels, RUN, "inner").select(
        "source_file", "line_no", *RUN,
        F.lit(ACCOUNT_REVENUE).alias("account_id"),
        F.when(is_clawback, amount).otherwise(zero()).cast(MONEY).alias("dr"),
        F.when(is_clawback, zero()).otherwise(amount).cast(MONEY).alias("cr"),
        F.col("customer_internal_id").alias("name"),
        memo.alias("memo"),
        "product", "brand", F.col("product_type").alias("technology"),
        F.when(is_clawback, F.lit("clawback")).otherwise(F.lit("reimbursement"))
        .alias("line_role")))


def corporate_fee_postings(summary: DataFrame, fee_accounts: DataFrame,
                           labels: DataFrame) -> DataFrame:
    """Every other mapped fee row of the fee summary, signed to DR or CR."""
    accounts = (
        unique_keys(fee_accounts, "amount_description", "fee_accounts")
        .select("amount_description", "account_id"))
    posted_elsewhere = BRAND_FEE_DESCRIPTIONS + (CLAWBACK, REIMBURSEMENT)
    rows = (summary.filter(~F.col("is_total")
                           & ~F.col("amount_description").isin(*posted_elsewhere))
            .join(accounts, "amount_description", "inner")
            .join(labels, RUN, "inner"))
    dr, cr = signed_to_dr_cr(F.col("amount"))
    return rows.select(
        *RUN, *FEE_KEYS, "account_id", dr.alias("dr"), cr.alias("cr"),
        F.concat(F.col("amount_description"), F.lit(" - "), F.col("period_label")).alias("memo"))
