"""Order reconciliation: statement against ledger, per order and run.

Every input is reduced to one row per order key before it is joined:
statement components are summed per (period, country, order_id), ledger
payments and tax lines per (period, order_id). The joins are then
order-level equi-joins, and looking up an order's ledger amounts costs one
aggregate over the ledger rather than a scan per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    BAND_MATCHED,
    BAND_RED,
    BAND_WHITE,
    CUSTOMER_NAME_MISSING,
    FACILITATOR_TAX_COMPONENT,
    FACILITATOR_TAX_COUNTRIES,
    LEDGER_CREDIT_MEMO,
    LEDGER_PAYMENT,
    LEDGER_REFUND,
    LEDGER_SALES_ORDER,
    LEDGER_TAX_ITEM,
    MONEY,
    ORDER_COMPONENTS,
    PRODUCT_ITEM_PREFIX,
    REASON_BASE_PRICE_DELTA,
    REASON_MISSING_PAYMENT,
    REASON_MISSING_REFUND,
    REASON_PREVIOUS_PERIOD,
    REASON_REFUND_LESS,
    REASON_UNKNOWN,
    REPORT_MISSING_RMA,
    REPORT_PENDING_RECEIPT,
)
from ledgerloom.functions.money import money_sum
from ledgerloom.operators.customers import customer_code_of

RUN = ["period", "country"]
ORDER = ["period", "country", "order_id"]
CUSTOMER_COLUMNS = ["name", "customer_code", "customer_internal_id"]
COMPONENT_COLUMNS = [c for _, c in ORDER_COMPONENTS] + [FACILITATOR_TAX_COMPONENT[1]]


def is_facilitator_country(country: Column) -> Column:
    return F.coalesce(country.isin(*FACILITATOR_TAX_COUNTRIES), F.lit(False))


def component_lines(staged_statement: DataFrame) -> DataFrame:
    """Statement lines that make up an order's grand total."""
    desc = F.col("amount_description")
    base = desc.isin(*[d for d, _ in ORDER_COMPONENTS])
    facilitator = (desc == FACILITATOR_TAX_COMPONENT[0]) & is_facilitator_country(F.col("country"))
    return staged_statement.filter(
        (base | facilitator) & F.col("order_id").isNotNull() & F.col("amount").isNotNull())


def order_component_pivot(staged_statement: DataFrame, customers: DataFrame,
                          default_customer_id: Column) -> DataFrame:
    """One row per (period, country, order_id) with summed components.

    Lines are summed per order first (map-side combine), then the order's
    customer is attached with one order-level join. Orders without a
    customer internal id drop out; they are listed by missing_customer_ids.
    """
    desc = F.col("amount_description")
    sums = [money_sum(F.when(desc == d, F.col("amount"))).alias(c)
            for d, c in ORDER_COMPONENTS + (FACILITATOR_TAX_COMPONENT,)]
    per_order = component_lines(staged_statement).groupBy(*ORDER).agg(*sums)
    known = customers.withColumn("_known", F.lit(True))
    joined = per_order.join(known, ["period", "order_id"], "left")
    joined = joined.withColumns({
        "name": F.coalesce(F.col("name"), F.lit(CUSTOMER_NAME_MISSING)),
        "customer_code": F.coalesce(F.col("customer_code"),
                                    customer_code_of(F.lit(CUSTOMER_NAME_MISSING))),
        "customer_internal_id": F.when(F.col("_known").isNotNull(), F.col("customer_internal_id"))
        .otherwise(default_customer_id),
    })
    grand_total = sum((F.col(c) for c in COMPONENT_COLUMNS), F.lit(0)).cast(MONEY)
    return (joined.filter(F.col("customer_internal_id").isNotNull())
            .select(*ORDER, *CUSTOMER_COLUMNS, *COMPONENT_COLUMNS,
                    grand_total.alias("grand_total")))


def ledger_order_amounts(staged_payments: DataFrame, keys: tuple[str, ...] = ("period", "order_id")) -> DataFrame:
    """Per key: summed Payment and Customer Refund amounts."""
    kind = F.col("type")
    return (staged_payments
            .filter(F.col("order_id").isNotNull() & kind.isin(LEDGER_PAYMENT, LEDGER_REFUND))
            .groupBy(*keys)
            .agg(money_sum(F.when(kind == LEDGER_PAYMENT, F.col("amount"))).alias("payment"),
                 money_sum(F.when(kind == LEDGER_REFUND, F.col("amount"))).alias("refund")))


def ledger_tax_amounts(staged_order_lines: DataFrame, keys: tuple[str, ...] = ("period", "order_id")) -> DataFrame:
    """Per key: sales-tax lines in total, on credit memos and
    on sales orders (tax counterparty lines included)."""
    kind = F.col("type")
    return (staged_order_lines
            .filter((F.col("item") == LEDGER_TAX_ITEM) & F.col("order_id").isNotNull())
            .groupBy(*keys)
            .agg(money_sum(F.col("amount")).alias("tax_all"),
                 money_sum(F.when(kind == LEDGER_CREDIT_MEMO, F.col("amount")))
                 .alias("tax_credit_memo"),
                 money_sum(F.when(kind == LEDGER_SALES_ORDER, F.col("amount")))
                 .alias("tax_sales_order")))


def band_of(delta: Column, tolerance: int) -> Column:
    return (F.when(delta == 0, F.lit(BAND_MATCHED))
            .when(F.abs(delta) <= tolerance, F.lit(BAND_WHITE))
            .otherwise(F.lit(BAND_RED)))


def _missing_payment(g: Column, d: Column, sale: Column, credit: Column) -> Column:
    return (g >= 0) & (d == g) & ((sale == 0) | (credit == 0))


def _missing_rma_test(g: Column, d: Column) -> Column:
    return (F.abs(d) == 2 * F.abs(g)) | (g == 0)


def red_reason(g: Column, principal: Column, sale: Column, credit: Column,
               d: Column) -> Column:
    """First matching of the six red-difference reasons."""
    return (F.when(_missing_payment(g, d, sale, credit), F.lit(REASON_MISSING_PAYMENT))
            .when(F.abs(d) < F.abs(g), F.lit(REASON_BASE_PRICE_DELTA))
            .when((credit != 0) & (sale > F.abs(credit)), F.lit(REASON_REFUND_LESS))
            .when(_missing_rma_test(g, d) | (principal == 0) | ((g < 0) & (credit == 0)),
                  F.lit(REASON_MISSING_REFUND))
            .when((g < 0) & (principal == g) & (sale == F.abs(credit)),
                  F.lit(REASON_PREVIOUS_PERIOD))
            .otherwise(F.lit(REASON_UNKNOWN)))


def _with_band_and_reason(df: DataFrame, tolerance: int) -> DataFrame:
    band = band_of(F.col("delta"), tolerance)
    df = df.withColumn("band", band)
    return df.withColumn("reason", F.when(F.col("band") == BAND_RED, red_reason(
        F.col("grand_total"), F.col("principal"), F.col("sale"), F.col("credit"),
        F.col("delta"))))


def reconcile_orders(pivot: DataFrame, amounts: DataFrame, taxes: DataFrame,
                     tolerance: int = 20) -> DataFrame:
    """Every settled order matched against the ledger.

    Sale and credit are picked by the sign of the principal; in facilitator
    tax countries the ledger's tax lines adjust the difference when tax was
    withheld. delta = grand_total - sale - credit + tax_adjust.
    """
    joined = (pivot.join(amounts, ["period", "order_id"], "left")
              .join(taxes, ["period", "order_id"], "left"))
    pr = F.col("principal")
    p = F.coalesce(F.col("payment"), F.lit(0))
    r = F.coalesce(F.col("refund"), F.lit(0))
    m = F.col("mf_tax_principal")
    sale = F.when(pr < 0, F.lit(0)).otherwise(p).cast(MONEY)
    credit = F.when(pr > 0, F.lit(0)).otherwise(r).cast(MONEY)
    ledger_tax = (F.when(pr == 0, F.col("tax_all"))
                  .when(pr < 0, F.col("tax_credit_memo"))
                  .otherwise(F.col("tax_sales_order")))
    tax_adjust = F.when(is_facilitator_country(F.col("country")) & (m != 0),
                        F.coalesce(ledger_tax, F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
    recon = joined.select(
        *ORDER, *CUSTOMER_COLUMNS, "principal", "grand_total", "mf_tax_principal",
        sale.alias("sale"), credit.alias("credit"), tax_adjust.alias("tax_adjust"),
        p.cast(MONEY).alias("ledger_payment"), r.cast(MONEY).alias("ledger_refund"))
    recon = recon.withColumns({
        "mf_tax": (-F.col("mf_tax_principal") - F.col("tax_adjust")).cast(MONEY),
        "delta": (F.col("grand_total") - F.col("sale") - F.col("credit")
                  + F.col("tax_adjust")).cast(MONEY),
    })
    return _with_band_and_reason(recon, tolerance)


RECON_COLUMNS = ("period", "country", "order_id", "name", "customer_code",
                 "customer_internal_id", "principal", "grand_total", "sale", "credit",
                 "tax_adjust", "mf_tax", "delta", "band", "reason")


def rematch_red_orders(recon: DataFrame, tolerance: int = 20) -> DataFrame:
    """Second match: red orders take both ledger payment and refund,
    whatever the principal's sign; band and reason are recomputed."""
    red = F.col("band") == BAND_RED
    rematched = recon.withColumns({
        "sale": F.when(red, F.col("ledger_payment")).otherwise(F.col("sale")).cast(MONEY),
        "credit": F.when(red, F.col("ledger_refund")).otherwise(F.col("credit")).cast(MONEY),
    })
    rematched = rematched.withColumn(
        "delta", F.when(red, F.col("grand_total") - F.col("sale") - F.col("credit")
                        + F.col("tax_adjust")).otherwise(F.col("delta")).cast(MONEY))
    return _with_band_and_reason(rematched, tolerance)


def red_delta_reasons(recon: DataFrame) -> DataFrame:
    return (recon.filter(F.col("band") == BAND_RED)
            .select(*ORDER, "grand_total", "principal", "sale", "credit", "delta", "reason"))


def pending_receipt_orders(staged_order_lines: DataFrame) -> DataFrame:
    """(period, order_id) with a product credit memo already in the ledger."""
    return (staged_order_lines
            .filter((F.col("type") == LEDGER_CREDIT_MEMO)
                    & F.col("item").startswith(PRODUCT_ITEM_PREFIX)
                    & F.col("order_id").isNotNull())
            .groupBy("period", "order_id")
            .agg(money_sum(F.col("amount")).alias("credit_memo_amount")))


def report_reasons(red: DataFrame, pending: DataFrame) -> DataFrame:
    """Red orders relabelled for the run report.

    In a run with any Missing Refund, pending orders (credit memo present)
    become 'RMA Missing Refund / Pending Receipt'. In a run without, every
    red order is relabelled as Missing RMA, Missing Payment, Base Price Delta
    or Unknown. The per-run flag is an aggregate joined back, not a window.
    """
    runs = (red.groupBy(*RUN)
            .agg(F.bool_or(F.col("reason") == REASON_MISSING_REFUND).alias("run_has_missing_refund")))
    flagged = (red.join(runs, RUN, "inner")
               .join(pending.select("period", "order_id", F.lit(True).alias("pending")),
                     ["period", "order_id"], "left"))
    g, d = F.col("grand_total"), F.col("delta")
    relabel = (F.when(_missing_rma_test(g, d), F.lit(REPORT_MISSING_RMA))
               .when(_missing_payment(g, d, F.col("sale"), F.col("credit")),
                     F.lit(REASON_MISSING_PAYMENT))
               .when(F.abs(d) < F.abs(g), F.lit(REASON_BASE_PRICE_DELTA))
               .otherwise(F.lit(REASON_UNKNOWN)))
    pending_label = F.when(
        (F.col("reason") == REASON_MISSING_REFUND) & F.col("pending").isNotNull(),
        F.lit(REPORT_PENDING_RECEIPT)).otherwise(F.col("reason"))
    return flagged.select(
        *ORDER, "reason",
        F.when(F.col("run_has_missing_refund"), pending_label).otherwise(relabel)
        .alias("report_reason"))


def delta_totals(recon: DataFrame) -> DataFrame:
    """Per run and band (white, red): summed delta and order count."""
    return (recon.filter(F.col("band").isin(BAND_WHITE, BAND_RED))
            .groupBy(*RUN, "band")
            .agg(money_sum(F.col("delta")).alias("delta_sum"),
                 F.count(F.lit(1)).alias("order_count")))


def pending_receipts(recon: DataFrame, pending: DataFrame) -> DataFrame:
    """Missing Refund orders whose credit memo already exists."""
    return (recon.filter(F.col("reason") == REASON_MISSING_REFUND)
            .join(pending, ["period", "order_id"], "inner")
            .select(*ORDER, "delta", "credit_memo_amount"))
