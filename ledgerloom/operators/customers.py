"""Customer enrichment of statement lines.

The ledger knows each order's customer; the statement does not. The ledger
name of an order is chosen once per (period, order_id), its customer code
looked up once per order, and only then joined to statement lines on the
order key. A catch-all customer that owns a large share of all orders is
therefore never a join key on the line-level join, and lines without an
order id (account-level fees) bypass the join instead of piling up in the
null-key partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import CUSTOMER_NAME_MISSING, PRINCIPAL
from ledgerloom.functions.money import money_sum
from ledgerloom.operators.joins import unique_keys

ORDER_KEY = ["period", "order_id"]


def without_tax_counterparties(ledger_lines: DataFrame,
                               tax_counterparties: DataFrame) -> DataFrame:
    """Drop ledger lines booked to a tax authority or tax vendor (exact name);
    lines with a null name stay."""
    names = tax_counterparties.select("name").distinct()
    return ledger_lines.join(names, "name", "left_anti")


def order_customer_names(staged_order_lines: DataFrame,
                         tax_counterparties: DataFrame) -> DataFrame:
    """The customer name of each ledger order.

    Lines are taken in file order; of each distinct name (null included) the
    first line counts, and the name whose first line comes last wins: names
    A, B, A give B. Both aggregations group by a superset of the order key,
    so one shuffle on (period, order_id) serves both.
    """
    lines = (without_tax_counterparties(staged_order_lines, tax_counterparties)
             .filter(F.col("order_id").isNotNull())
             .select("period", "order_id", "name", "source_file", "line_no")
             .repartition("period", "order_id"))
    first_seen = (lines.groupBy("period", "order_id", "name")
                  .agg(F.min(F.struct("source_file", "line_no")).alias("first_pos")))
    return (first_seen.groupBy("period", "order_id")
            .agg(F.max_by("name", "first_pos").alias("name")))


def customer_code_of(name):
    """The customer code: the name up to its first space."""
    return F.substring_index(name, " ", 1)


def order_customers(order_names: DataFrame, customer_codes: DataFrame) -> DataFrame:
    """(period, order_id) -> name, customer_code, customer_internal_id.

    A null name becomes CUSTOMER_NAME_MISSING before the code lookup. A
    customer code listed twice fails the job.
    """
    codes = unique_keys(customer_codes.select("customer_code", "customer_internal_id"),
                        "customer_code", "customer_codes")
    named = order_names.withColumn("name", F.coalesce(F.col("name"), F.lit(CUSTOMER_NAME_MISSING)))
    named = named.withColumn("customer_code", customer_code_of(F.col("name")))
    joined = named.join(codes, "customer_code", "left")
    return joined.select(
        "period", "order_id", "name", "customer_code", "customer_internal_id")


def missing_name_customer_id(customer_codes: DataFrame):
    """Scalar: the internal id listed for the CUSTOMER_NAME_MISSING code, if any."""
    return (customer_codes
            .filter(F.col("customer_code") == customer_code_of(F.lit(CUSTOMER_NAME_MISSING)))
            .select(F.max("customer_internal_id"))
            .scalar())


def attach_customers(lines: DataFrame, customers: DataFrame,
                     customer_codes: DataFrame) -> DataFrame:
    """Statement lines with name, customer_code and customer_internal_id.

    Row count is unchanged: ``customers`` has one row per order key. Lines
    whose order is unknown to the ledger (or that have no order id) get the
    CUSTOMER_NAME_MISSING name and that code's internal id, if listed.
    """
    default_id = missing_name_customer_id(customer_codes)
    with_order = lines.filter(F.col("order_id").isNotNull())
    without_order = lines.filter(F.col("order_id").isNull())
    matched = with_order.join(
        customers.withColumnRenamed("name", "_name")
        .withColumnRenamed("customer_code", "_code")
        .withColumnRenamed("customer_internal_id", "_cid")
        .withColumn("_known", F.lit(True)),
        ORDER_KEY, "left")
    enriched = matched.withColumns({
        "name": F.coalesce(F.col("_name"), F.lit(CUSTOMER_NAME_MISSING)),
        "customer_code": F.coalesce(F.col("_code"),
                                    customer_code_of(F.lit(CUSTOMER_NAME_MISSING))),
        "customer_internal_id": F.when(F.col("_known").isNotNull(), F.col("_cid"))
        .otherwise(default_id),
    }).drop("_name", "_code", "_cid", "_known")
    orphan = without_order.withColumns({
        "name": F.lit(CUSTOMER_NAME_MISSING),
        "customer_code": customer_code_of(F.lit(CUSTOMER_NAME_MISSING)),
        "customer_internal_id": default_id,
    })
    return enriched.unionByName(orphan)


def missing_customer_ids(principal_lines_with_customers: DataFrame) -> DataFrame:
    """Principal lines with no customer internal id; they cannot be reconciled."""
    return (principal_lines_with_customers
            .filter((F.col("amount_description") == PRINCIPAL)
                    & F.col("customer_internal_id").isNull())
            .select("source_file", "line_no", "period", "country", "order_id",
                    "amount_description", "amount", "posted_date", "name",
                    "customer_internal_id"))


def missing_id_summary(missing: DataFrame) -> DataFrame:
    """Per run: lines without customer id, the amount at risk, distinct orders."""
    return (missing.groupBy("period", "country")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 money_sum(F.col("amount")).alias("amount_at_risk"),
                 F.count_distinct("order_id").alias("distinct_orders")))


def tax_name_audit(staged_order_lines: DataFrame, tax_counterparties: DataFrame,
                   word: str = "Tax") -> DataFrame:
    """Names containing ``word`` (case-sensitive) that survived the tax
    counterparty exclusion, with their line counts per period."""
    return (without_tax_counterparties(staged_order_lines, tax_counterparties)
            .filter(F.col("name").contains(word))
            .groupBy("period", "name")
            .agg(F.count(F.lit(1)).alias("line_count")))
