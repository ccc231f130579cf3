"""SKU resolution and product enrichment.

Resolution works on the distinct raw SKUs, never on lines. The catalog rule
"a catalog SKU or ASIN occurs in the raw SKU" is a theta join; it is turned
into an equi-join by cutting each raw SKU into its substrings of exactly the
lengths that catalog keys have (a handful of distinct lengths, obtained as a
scalar subquery) and joining those substrings to the catalog keys. The work
is linear in the raw SKUs' total length times the number of key lengths,
with no pair of raw SKU and catalog row ever enumerated.

Line-level enrichment then joins lines to one row per raw SKU. A single SKU
can sit on a large share of all lines, so that join is salted; aggregations
over products pre-aggregate lines by raw SKU before any join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    BRAND_FEE_DESCRIPTIONS,
    COMMISSION,
    CORPORATE,
    FULFILLMENT_FEE,
    MULTI_BRAND,
    NO_SUBSTRING_MATCH_ENDING,
    PRINCIPAL,
)
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.skus import strip_sku_affixes
from ledgerloom.operators.joins import unique_keys

PRODUCT_COLUMNS = ("product", "brand", "product_type", "product_internal_id")


def validated_catalog(product_catalog: DataFrame) -> DataFrame:
    """The catalog; reading it fails when a SKU is listed twice."""
    return unique_keys(product_catalog, "sku", "product_catalog")


def distinct_raw_skus(staged_statement: DataFrame) -> DataFrame:
    """Distinct non-null raw SKUs of the statement (column raw_sku)."""
    return (staged_statement.filter(F.col("sku").isNotNull())
            .select(F.col("sku").alias("raw_sku")).distinct())


def strip_sku_table(raw_skus: DataFrame) -> DataFrame:
    """raw_sku -> stripped_sku and the number of changing strip steps."""
    stripped = strip_sku_affixes(F.col("raw_sku"))
    return raw_skus.select(
        "raw_sku",
        stripped["stripped"].alias("stripped_sku"),
        stripped["steps"].alias("steps"))


def catalog_match_keys(catalog: DataFrame) -> DataFrame:
    """(key, sku): every catalog SKU and ASIN usable for substring matching,
    i.e. of catalog rows with a non-empty ASIN."""
    with_asin = catalog.filter(F.col("asin").isNotNull() & (F.col("asin") != ""))
    return (with_asin.select("sku", F.explode(F.array("sku", "asin")).alias("key"))
            .distinct())


def substring_matches(raw_skus: DataFrame, keys: DataFrame) -> DataFrame:
    """raw_sku -> the longest catalog SKU (alphabetically first on ties)
    whose SKU or ASIN occurs in raw_sku as a literal substring."""
    lengths = keys.select(F.array_sort(F.collect_set(F.length("key")))).scalar()
    windows = (raw_skus
               .select("raw_sku", F.explode(lengths).alias("k"))
               .filter(F.col("k") <= F.length("raw_sku"))
               .select("raw_sku", "k",
                       F.explode(F.sequence(F.lit(1), F.length("raw_sku") - F.col("k") + 1))
                       .alias("pos"))
               .select("raw_sku", F.substring("raw_sku", F.col("pos"), F.col("k")).alias("key")))
    return (windows.join(keys, "key", "inner")
            .groupBy("raw_sku")
            .agg(F.min(F.struct((-F.length("sku")).alias("neg_len"), "sku"))["sku"]
                 .alias("sku")))


def resolve_skus(raw_skus: DataFrame, catalog: DataFrame) -> DataFrame:
    """raw_sku -> sku, cleaned.

    An exact catalog SKU stays (cleaned false). Otherwise, unless the raw
    SKU ends in 'N01', the substring match wins (cleaned true). Otherwise
    the SKU with its affixes stripped is used (cleaned false).
    """
    catalog_skus = catalog.select(F.col("sku").alias("raw_sku"))
    exact = (raw_skus.join(catalog_skus, "raw_sku", "left_semi")
             .select("raw_sku", F.col("raw_sku").alias("sku"), F.lit(False).alias("cleaned")))
    rest = raw_skus.join(catalog_skus, "raw_sku", "left_anti")
    eligible = rest.filter(~F.col("raw_sku").endswith(NO_SUBSTRING_MATCH_ENDING))
    matched = (substring_matches(eligible, catalog_match_keys(catalog))
               .select("raw_sku", "sku", F.lit(True).alias("cleaned")))
    unmatched = rest.join(matched.select("raw_sku"), "raw_sku", "left_anti")
    stripped = (strip_sku_table(unmatched)
                .select("raw_sku", F.col("stripped_sku").alias("sku"),
                        F.lit(False).alias("cleaned")))
    return exact.unionByName(matched).unionByName(stripped)


def sku_dimensions(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """raw_sku -> resolved_sku, cleaned and the catalog's product columns."""
    attrs = catalog.select(F.col("sku").alias("resolved_sku"), *PRODUCT_COLUMNS)
    return (resolved.withColumnRenamed("sku", "resolved_sku")
            .join(attrs, "resolved_sku", "left")
            .select("raw_sku", "resolved_sku", "cleaned", *PRODUCT_COLUMNS))


def attach_products(lines: DataFrame, dims: DataFrame) -> DataFrame:
    """Lines with raw_sku, resolved_sku, cleaned and product columns.

    Row count is unchanged. Lines without a SKU bypass the join.
    """
    with_sku = lines.filter(F.col("sku").isNotNull()).withColumn("raw_sku", F.col("sku"))
    without_sku = lines.filter(F.col("sku").isNull()).withColumn("raw_sku", F.col("sku"))
    joined = with_sku.join(dims, "raw_sku", "left")
    empty_dims = {
        "resolved_sku": F.lit(None).cast("string"),
        "cleaned": F.lit(False),
        **{c: F.lit(None).cast("string") for c in PRODUCT_COLUMNS},
    }
    joined = joined.withColumn("cleaned", F.coalesce(F.col("cleaned"), F.lit(False)))
    return joined.unionByName(without_sku.withColumns(empty_dims))


def lines_by_raw_sku(lines: DataFrame, keys: list[str], sums: dict) -> DataFrame:
    """Pre-aggregate lines by ``keys`` plus raw SKU before a product join.

    ``sums`` maps output names to Column expressions to sum. A hot SKU is
    folded by the map-side combine, so the later join sees one row per
    (keys, raw SKU) instead of every line.
    """
    return (lines.withColumn("raw_sku", F.col("sku"))
            .groupBy(*keys, "raw_sku")
            .agg(*[money_sum(expr).alias(name) for name, expr in sums.items()],
                 F.count(F.lit(1)).alias("line_count")))


def brand_fee_lines_by_sku(staged_statement: DataFrame) -> DataFrame:
    """Brand fee lines (commission and fulfillment, non-null amount) summed
    per run and raw SKU."""
    fees = staged_statement.filter(
        F.col("amount_description").isin(*BRAND_FEE_DESCRIPTIONS) & F.col("amount").isNotNull())
    return lines_by_raw_sku(fees, ["period", "country"], {
        "commission": F.when(F.col("amount_description") == COMMISSION, F.col("amount")),
        "fulfillment": F.when(F.col("amount_description") == FULFILLMENT_FEE, F.col("amount")),
    })


def with_sku_dimensions(by_sku: DataFrame, dims: DataFrame) -> DataFrame:
    """Pre-aggregated rows joined to their SKU dimensions (null SKU gives nulls)."""
    return by_sku.join(dims, "raw_sku", "left").withColumn(
        "cleaned", F.coalesce(F.col("cleaned"), F.lit(False)))


def brand_fee_summary(brand_fees_with_dims: DataFrame) -> DataFrame:
    """Per run and brand (null brand as Multi-Brand): commission, fulfillment
    and their total, plus one run total row (is_total true, brand null)."""
    branded = brand_fees_with_dims.withColumn(
        "brand", F.coalesce(F.col("brand"), F.lit(MULTI_BRAND)))
    summary = branded.groupingSets(
        [["period", "country", "brand"], ["period", "country"]],
        "period", "country", "brand",
    ).agg(money_sum(F.col("commission")).alias("commission"),
          money_sum(F.col("fulfillment")).alias("fulfillment"),
          F.grouping_id().alias("_gid"))
    return summary.select(
        "period", "country",
        F.when(F.col("_gid") == 0, F.col("brand")).alias("brand"),
        (F.col("_gid") != 0).alias("is_total"),
        "commission", "fulfillment",
        (F.col("commission") + F.col("fulfillment")).cast("decimal(18,2)").alias("total"))


def unmatched_skus(brand_fees_with_dims: DataFrame) -> DataFrame:
    """Per run: resolved SKUs on brand fee lines without a catalog brand."""
    return (brand_fees_with_dims
            .filter(F.col("resolved_sku").isNotNull() & F.col("brand").isNull())
            .groupBy("period", "country", "resolved_sku")
            .agg(F.sum("line_count").cast("long").alias("line_count")))


def unmatched_skus_all_lines(staged_statement: DataFrame, dims: DataFrame) -> DataFrame:
    """Same as ``unmatched_skus`` but counting brand fee lines with a null
    amount too."""
    fees = staged_statement.filter(F.col("amount_description").isin(*BRAND_FEE_DESCRIPTIONS))
    by_sku = lines_by_raw_sku(fees, ["period", "country"], {})
    return unmatched_skus(with_sku_dimensions(by_sku, dims))


def sku_fee_rates(staged_statement: DataFrame, dims: DataFrame) -> DataFrame:
    """Per resolved SKU and country over all periods: order principal,
    commission, fulfillment and the commission rate."""
    lines = staged_statement.filter(F.col("amount").isNotNull() & F.col("sku").isNotNull())
    desc = F.col("amount_description")
    by_sku = lines_by_raw_sku(lines, ["country"], {
        "principal": F.when((desc == PRINCIPAL) & (F.col("transaction_type") == "Order"),
                            F.col("amount")),
        "commission": F.when(desc == COMMISSION, F.col("amount")),
        "fulfillment": F.when(desc == FULFILLMENT_FEE, F.col("amount")),
    })
    joined = with_sku_dimensions(by_sku, dims).filter(F.col("resolved_sku").isNotNull())
    rates = (joined.groupBy("resolved_sku", "country")
             .agg(F.first("brand", ignorenulls=True).alias("brand"),
                  money_sum(F.col("principal")).alias("principal"),
                  money_sum(F.col("commission")).alias("commission"),
                  money_sum(F.col("fulfillment")).alias("fulfillment")))
    return rates.withColumn(
        "commission_rate",
        F.when(F.col("principal") != 0,
               (-F.col("commission") / F.col("principal")).cast("double")))


def clawback_dimensions(lines_with_products: DataFrame) -> DataFrame:
    """Product columns with the fee journal's defaults for missing values."""
    return lines_with_products.withColumns({
        "product": F.coalesce(F.col("product"), F.lit(CORPORATE)),
        "brand": F.coalesce(F.col("brand"), F.lit(MULTI_BRAND)),
        "product_type": F.coalesce(F.col("product_type"), F.lit(CORPORATE)),
    })
