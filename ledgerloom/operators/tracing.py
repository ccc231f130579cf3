"""Where amounts of the statement end up, and where differences come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    BAND_RED,
    CLAWBACK,
    COMMISSION,
    FACILITATOR_TAX_COMPONENT,
    FULFILLMENT_FEE,
    JE1,
    JE2,
    MULTI_BRAND,
    ORDER_COMPONENTS,
    PRINCIPAL,
    REIMBURSEMENT,
)
from ledgerloom.functions.money import money_sum
from ledgerloom.operators.joins import unique_keys
from ledgerloom.operators.reconcile import ORDER, is_facilitator_country

LEAST_SHARE = 100  # a listed group has at least one part in this many of all differences


def trace_statement_lines(lines: DataFrame, brand_routes: DataFrame, fee_accounts: DataFrame) -> DataFrame:
    """The journal and role of the posting that each line's amount enters, or the
    reason why it enters none. ``lines`` have their customer and product columns."""
    desc = F.col("amount_description")
    of_order = desc.isin(*[d for d, _ in ORDER_COMPONENTS]) | (
        (desc == FACILITATOR_TAX_COMPONENT[0]) & is_facilitator_country(F.col("country")))
    routes = unique_keys(brand_routes.select("brand"), "brand", "brand_routes").select(
        F.col("brand").alias("_brand"), F.lit(True).alias("_routed"))
    accounts = unique_keys(fee_accounts.select("amount_description"), "amount_description", "fee_accounts").select(
        F.col("amount_description").alias("_description"), F.lit(True).alias("_mapped"))

    def posted(journal: str, role: str):
        return F.struct(F.lit(journal).alias("journal"), F.lit(role).alias("line_role"),
                        F.lit(None).cast("string").alias("reason"))

    def unposted(reason: str):
        return F.struct(F.lit(None).cast("string").alias("journal"), F.lit(None).cast("string").alias("line_role"),
                        F.lit(reason).alias("reason"))

    routed = F.col("_routed").isNotNull()
    way = (F.when(of_order & F.col("order_id").isNotNull() & F.col("customer_internal_id").isNotNull(), posted(JE1, "order"))
           .when(of_order, unposted("no customer"))
           .when((desc == COMMISSION) & routed, posted(JE2, "commission"))
           .when((desc == FULFILLMENT_FEE) & routed, posted(JE2, "fulfillment"))
           .when(desc.isin(COMMISSION, FULFILLMENT_FEE), unposted("no brand route"))
           .when(desc == CLAWBACK, posted(JE2, "clawback"))
           .when(desc == REIMBURSEMENT, posted(JE2, "reimbursement"))
           .when(F.col("_mapped") & F.col("amount_type").isNotNull() & F.col("transaction_type").isNotNull(),
                 posted(JE2, "corporate_fee"))
           .when(F.col("_mapped"), unposted("incomplete line")).otherwise(unposted("no account")))
    return (lines.filter(F.col("amount").isNotNull())
            .join(routes, F.coalesce("brand", F.lit(MULTI_BRAND)) == F.col("_brand"), "left")
            .join(accounts, desc == F.col("_description"), "left")
            .select("source_file", "line_no", "period", "country", "order_id", "amount_description", "amount",
                    way.alias("way")).select("*", "way.*").drop("way"))


def locate_red_differences(recon: DataFrame, product_lines: DataFrame) -> DataFrame:
    """The smallest groups of country, brand and SKU that hold one percent or more of all
    red differences by themselves.

    An order counts for the SKU of its largest 'Principal' line. SKUs are listed first; a
    brand needs one percent without its listed SKUs, and a country without
    its listed brands and SKUs. One aggregate per SKU feeds all levels.
    """
    largest = (product_lines.filter((F.col("amount_description") == PRINCIPAL) & F.col("amount").isNotNull()
                                    & F.col("resolved_sku").isNotNull())
               .groupBy(*ORDER).agg(F.min(F.struct((-F.abs("amount")).alias("size"), F.col("resolved_sku").alias("sku"),
                                                   "brand")).alias("line")))
    skus = (recon.filter(F.col("band") == BAND_RED).join(largest, ORDER, "left")
            .groupBy("country", F.coalesce("line.brand", F.lit(MULTI_BRAND)).alias("brand"), "line.sku")
            .agg(F.count(F.lit(1)).alias("red_orders"), money_sum(F.abs("delta")).alias("red_abs_delta")))
    total = skus.agg(F.sum("red_abs_delta").alias("_total"))
    skus = skus.withColumn("own_delta", F.col("red_abs_delta")).crossJoin(F.broadcast(total))  # one row
    listed = (F.col("own_delta") > 0) & (LEAST_SHARE * F.col("own_delta") >= F.col("_total"))

    def level_above(groups: DataFrame, *keys: str) -> DataFrame:
        return groups.groupBy(*keys, "_total").agg(
            F.sum("red_orders").alias("red_orders"), money_sum(F.col("red_abs_delta")).alias("red_abs_delta"),
            money_sum(F.when(~listed, F.col("own_delta"))).alias("own_delta"))

    brands = level_above(skus, "country", "brand")
    levels = {"sku": skus, "brand": brands, "country": level_above(brands, "country")}
    found = [df.filter(listed).select(
        F.lit(level).alias("level"), "country", *(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                                  for c in ("brand", "sku")),
        "red_orders", "red_abs_delta", "own_delta") for level, df in levels.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])
