"""The payment journal (JE1), the fee journal (JE2) and their checks.

Journal lines of every run live in one DataFrame with ``period`` and
``country`` columns. A plug line is derived from a per-run aggregate that is
unioned back, never from a window over the run: a run can hold millions of
lines and a window would put them all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    ACCOUNT_CORRECTION,
    ACCOUNT_PLUG,
    ACCOUNT_REFUND,
    ACCOUNT_SALE,
    ACCOUNT_SALES_TAX,
    BALANCED,
    BANK_DEPOSIT_MEMO_PREFIX,
    BAND_RED,
    BAND_WHITE,
    CHANNEL,
    CORPORATE,
    CORRECTION_MEMO,
    DEPARTMENT,
    FACILITATOR_TAX_COUNTRIES,
    FEE_JOURNAL_SUFFIX,
    JE1,
    JE2,
    MONEY,
    PAYMENT_MEMO_PREFIX,
    RED_LEVY_MEMO,
    UNBALANCED,
    WHITE_LEVY_MEMO,
)
from ledgerloom.functions.money import money_sum, round_money
from ledgerloom.functions.postings import zero, signed_to_dr_cr
from ledgerloom.operators.fees import FEE_KEYS

RUN = ["period", "country"]
JOURNAL_COLUMNS = (
    "period", "country", "journal", "order_id", "line_role", "external_id",
    "account_id", "dr", "cr", "name", "memo", "department", "product", "brand",
    "technology", "channel", "region", "line_seq", "position",
)
# Display headers of the ledger import file, in column order.
EXPORT_HEADERS = (
    ("external_id", "External ID"), ("account_id", "Account"), ("dr", "DR"),
    ("cr", "CR"), ("name", "Name"), ("memo", "Memo"), ("department", "Department"),
    ("product", "Product"), ("brand", "Brand"), ("technology", "Technology"),
    ("channel", "Channel"), ("region", "Region"),
)

# Posting order of JE2's parts, used to keep the export in posting order.
_JE2_PART_ORDER = {"brand": 1, "clawback": 2, "corporate": 3, "correction": 4, "plug": 5}


def payment_memo(label: Column) -> Column:
    return F.concat(F.lit(PAYMENT_MEMO_PREFIX), label)


def payment_lines(recon: DataFrame, labels: DataFrame) -> DataFrame:
    """Zero to two lines per order: credit the sale, debit the refund.

    Zero amounts are skipped, except that an order with delta 0 and
    sale + credit = 0 gets both lines.
    """
    rows = recon.join(labels.select(*RUN, "period_label"), RUN, "inner")
    base = payment_memo(F.col("period_label"))
    memo = F.when(F.col("band") == BAND_RED, F.concat(base, F.lit(" - "), F.col("order_id"))) \
        .otherwise(F.concat(base, F.lit(" "), F.col("order_id")))
    both = (F.col("delta") == 0) & ((F.col("sale") + F.col("credit")) == 0)
    lines = F.array(
        F.struct(F.lit("sale").alias("line_role"), F.lit(ACCOUNT_SALE).alias("account_id"),
                 zero().alias("dr"), F.abs(F.col("sale")).cast(MONEY).alias("cr"),
                 ((F.col("sale") != 0) | both).alias("keep")),
        F.struct(F.lit("refund").alias("line_role"), F.lit(ACCOUNT_REFUND).alias("account_id"),
                 F.abs(F.col("credit")).cast(MONEY).alias("dr"), zero().alias("cr"),
                 ((F.col("credit") != 0) | both).alias("keep")))
    return (rows.select(*RUN, "order_id", F.col("customer_internal_id").alias("name"),
                        memo.alias("memo"), F.inline(F.filter(lines, lambda s: s["keep"])))
            .select(*RUN, "order_id", "line_role", "account_id", "dr", "cr", "name", "memo"))


def levy_lines(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """One write-off line per run and band present: white or red levy on the
    country's levy account, signed to DR or CR."""
    rows = totals.join(labels.select(*RUN, "levy_account_id"), RUN, "inner")
    dr, cr = signed_to_dr_cr(F.col("delta_sum"))
    white = F.col("band") == BAND_WHITE
    return rows.select(
        *RUN,
        F.when(white, F.lit("white_levy")).otherwise(F.lit("red_levy")).alias("line_role"),
        F.col("levy_account_id").alias("account_id"), dr.alias("dr"), cr.alias("cr"),
        F.when(white, F.lit(WHITE_LEVY_MEMO)).otherwise(F.lit(RED_LEVY_MEMO)).alias("memo"))


def sales_tax_line(recon: DataFrame, labels: DataFrame) -> DataFrame:
    """Facilitator tax runs: debit the absolute total tax adjustment."""
    sums = (recon.filter(F.col("country").isin(*FACILITATOR_TAX_COUNTRIES))
            .groupBy(*RUN).agg(money_sum(F.col("tax_adjust")).alias("tax_adjust")))
    return sums.join(labels.select(*RUN, "period_label"), RUN, "inner").select(
        *RUN, F.lit("sales_tax").alias("line_role"),
        F.lit(ACCOUNT_SALES_TAX).alias("account_id"),
        F.abs(F.col("tax_adjust")).cast(MONEY).alias("dr"), zero().alias("cr"),
        payment_memo(F.col("period_label")).alias("memo"))


def _as_lines(df: DataFrame, journal: str, part: str) -> DataFrame:
    """Conform a posting frame to the journal schema (missing columns null)."""
    present = set(df.columns)
    cols = []
    for c in ("order_id", "name", "product", "brand", "technology", "line_role", "position"):
        cols.append(F.col(c) if c in present else F.lit(None).cast("string").alias(c))
    seq = _JE2_PART_ORDER.get(part, 0)
    return df.select(*RUN, F.lit(journal).alias("journal"), "account_id",
                     F.col("dr").cast(MONEY).alias("dr"), F.col("cr").cast(MONEY).alias("cr"),
                     "memo", *cols, F.lit(seq).alias("part_seq"))


def run_balances(lines: DataFrame) -> DataFrame:
    """Per run: sum(dr) and sum(cr) of the given lines."""
    return lines.groupBy(*RUN).agg(money_sum(F.col("dr")).alias("sum_dr"),
                                   money_sum(F.col("cr")).alias("sum_cr"))


def payment_plug(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """JE1 plug per run: |sum(cr) - sum(dr)|, always a debit."""
    sums = labels.select(*RUN, "period_label").join(run_balances(lines), RUN, "left")
    gap = F.coalesce(F.col("sum_cr"), zero()) - F.coalesce(F.col("sum_dr"), zero())
    return sums.select(*RUN, F.lit("plug").alias("line_role"),
                       F.lit(ACCOUNT_PLUG).alias("account_id"),
                       F.abs(gap).cast(MONEY).alias("dr"), zero().alias("cr"),
                       payment_memo(F.col("period_label")).alias("memo"))


def fee_plug(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """JE2 plug per run: x = sum(cr) - sum(dr) posted as |x|, a credit when
    x < 0, else a debit, so the journal balances."""
    sums = labels.select(*RUN, "period_label").join(run_balances(lines), RUN, "left")
    x = F.coalesce(F.col("sum_cr"), zero()) - F.coalesce(F.col("sum_dr"), zero())
    amount = F.abs(x).cast(MONEY)
    return sums.select(*RUN, F.lit("plug").alias("line_role"),
                       F.lit(ACCOUNT_PLUG).alias("account_id"),
                       F.when(x < 0, zero()).otherwise(amount).cast(MONEY).alias("dr"),
                       F.when(x < 0, amount).otherwise(zero()).cast(MONEY).alias("cr"),
                       F.concat(F.lit(BANK_DEPOSIT_MEMO_PREFIX), F.col("period_label"))
                       .alias("memo"))


def stamp(lines: DataFrame, labels: DataFrame, journal: str) -> DataFrame:
    """Journal dimensions: external id, department, channel, region, and
    Corporate for product dimensions not set by the line."""
    lab = labels.select(*RUN, "period_label", "region_label")
    external = F.col("period_label") if journal == JE1 else \
        F.concat(F.col("period_label"), F.lit(FEE_JOURNAL_SUFFIX))
    stamped = lines.join(lab, RUN, "inner").select(
        *RUN, "journal", "line_role", "order_id", external.alias("external_id"),
        "account_id", "dr", "cr", "name", "memo", F.lit(DEPARTMENT).alias("department"),
        F.coalesce(F.col("product"), F.lit(CORPORATE)).alias("product"),
        F.coalesce(F.col("brand"), F.lit(CORPORATE)).alias("brand"),
        F.coalesce(F.col("technology"), F.lit(CORPORATE)).alias("technology"),
        F.lit(CHANNEL).alias("channel"), F.col("region_label").alias("region"),
        "part_seq", "position")
    return stamped


def _finish(stamped: DataFrame) -> DataFrame:
    """Conform to the journal schema. line_seq is the posting order of the parts,
    position that of the lines in a part."""
    return stamped.withColumn("line_seq", F.col("part_seq").cast("long")).select(
        *JOURNAL_COLUMNS)


def payment_journal(order_lines: DataFrame, levies: DataFrame, sales_tax: DataFrame,
                    labels: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """JE1: order lines, levies, sales tax, optional corrections and the plug."""
    parts = [_as_lines(order_lines, JE1, "order"), _as_lines(levies, JE1, "levy"),
             _as_lines(sales_tax, JE1, "sales_tax")]
    if extra is not None:
        parts.append(_as_lines(extra, JE1, "correction"))
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    plug = _as_lines(payment_plug(body, labels), JE1, "plug")
    return _finish(stamp(body.unionByName(plug), labels, JE1))


def fee_journal(brand_lines: DataFrame, clawbacks: DataFrame, corporate: DataFrame,
                labels: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """JE2: brand, clawback and corporate postings, optional corrections and
    the balancing bank deposit line. Brands post in the order of their names,
    clawbacks as in the statement, other fees as in the fee summary."""
    statement_position = F.concat_ws(" ", "source_file", F.lpad(F.col("line_no").cast("string"), 19, "0"))
    parts = [_as_lines(brand_lines.withColumn("position", F.concat_ws(" ", "brand", "line_role")), JE2, "brand"),
             _as_lines(clawbacks.withColumn("position", statement_position), JE2, "clawback"),
             _as_lines(corporate.withColumns({"line_role": F.lit("corporate_fee"),
                                              "position": F.concat_ws(" ", *FEE_KEYS)}), JE2, "corporate")]
    if extra is not None:
        parts.append(_as_lines(extra, JE2, "correction"))
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    plug = _as_lines(fee_plug(body, labels), JE2, "plug")
    return _finish(stamp(body.unionByName(plug), labels, JE2))


def journal_totals(journals: DataFrame) -> DataFrame:
    totals = journals.groupBy(*RUN, "journal").agg(
        money_sum(F.col("dr")).alias("total_dr"), money_sum(F.col("cr")).alias("total_cr"))
    return totals.withColumn("difference",
                             (F.col("total_dr") - F.col("total_cr")).cast(MONEY))


def balance_check(totals: DataFrame) -> DataFrame:
    balanced = F.abs(F.col("total_dr") - F.col("total_cr")) < F.lit(0.01).cast(MONEY)
    return totals.select(*RUN, "journal", balanced.alias("balanced"),
                         F.when(balanced, F.lit(BALANCED)).otherwise(F.lit(UNBALANCED))
                         .alias("status"))


def bank_amounts(journals: DataFrame) -> DataFrame:
    """Per run and journal: dr - cr of the plug line."""
    return (journals.filter(F.col("line_role") == "plug")
            .groupBy(*RUN, "journal")
            .agg(money_sum(F.col("dr") - F.col("cr")).alias("bank")))


def restatement_entries(imported: DataFrame, restated: DataFrame) -> DataFrame:
    """The lines that turn imported journals into restated ones: one per run,
    journal, account, name and product dimensions whose balance changed."""
    keys = [*RUN, "journal", "account_id", "name", "product", "brand", "technology"]
    balance = (F.col("dr") - F.col("cr")).alias("balance")
    moves = restated.select(*keys, balance).unionByName(imported.select(*keys, (-balance).alias("balance")))
    dr, cr = signed_to_dr_cr(-F.col("change"))
    return (moves.groupBy(*keys).agg(money_sum(F.col("balance")).alias("change"))
            .filter("change <> 0").select(*keys, dr.alias("dr"), cr.alias("cr")))


def payout_totals(staged_statement: DataFrame) -> DataFrame:
    """Per run: summed payout, the first currency in file order and the
    number of settlements."""
    first_currency = F.min_by(
        "currency", F.when(F.col("currency").isNotNull(), F.struct("source_file", "line_no")))
    return staged_statement.groupBy(*RUN).agg(
        round_money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("payout"),
        first_currency.alias("currency"),
        F.count_distinct("settlement_id").alias("settlement_count"))


def sum_check(banks: DataFrame, targets: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per run: each journal's bank against its target and both together
    against the overall target; the payout is shown beside it."""
    pivot = banks.groupBy(*RUN).agg(
        money_sum(F.when(F.col("journal") == JE1, F.col("bank"))).alias("bank_je1"),
        money_sum(F.when(F.col("journal") == JE2, F.col("bank"))).alias("bank_je2"))
    joined = (targets.join(pivot, RUN, "left")
              .join(payouts.select(*RUN, "payout"), RUN, "left"))
    b1 = F.coalesce(F.col("bank_je1"), zero())
    b2 = F.coalesce(F.col("bank_je2"), zero())
    return joined.select(
        *RUN, b1.cast(MONEY).alias("bank_je1"), b2.cast(MONEY).alias("bank_je2"),
        "target_1", "target_2", "overall",
        (b1 - F.col("target_1")).cast(MONEY).alias("diff_je1"),
        (b2 - F.col("target_2")).cast(MONEY).alias("diff_je2"),
        (b1 + b2 - F.col("overall")).cast(MONEY).alias("overall_difference"),
        "payout")


def correction_lines(check: DataFrame) -> DataFrame:
    """Per run with a non-zero overall difference d: one levy line on the
    journal that misses its target (JE1 first), CR |d| when d < 0, else DR d."""
    d = F.col("overall_difference")
    return (check.filter(d != 0).select(
        *RUN,
        F.when(F.col("diff_je1") != 0, F.lit(JE1)).otherwise(F.lit(JE2)).alias("journal"),
        F.lit("correction").alias("line_role"),
        F.lit(ACCOUNT_CORRECTION).alias("account_id"),
        F.when(d < 0, zero()).otherwise(d).cast(MONEY).alias("dr"),
        F.when(d < 0, F.abs(d)).otherwise(zero()).cast(MONEY).alias("cr"),
        F.lit(CORRECTION_MEMO).alias("memo")))
