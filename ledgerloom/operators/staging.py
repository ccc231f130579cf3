"""Staging: from delivered text lines to typed, de-duplicated tables.

Each stage function returns ``(staged, rejects)``. A row whose amount text is
present but unreadable never reaches the staged table; it goes to the reject
table with its raw text and a reason, so one bad line cannot fail a close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import (
    PAYMENT_HEADER_NAME,
    PAYMENT_HEADER_TYPE,
    SETTLEMENT_HEADER_ID,
)
from ledgerloom.functions.money import (
    parse_accounting_amount,
    parse_decimal_comma,
    parse_grouped_number,
)
from ledgerloom.functions.runs import country_of, period_label, period_of
from ledgerloom.operators.joins import unique_keys

STAGED_STATEMENT_COLUMNS = (
    "source_file", "line_no", "period", "country", "period_label", "settlement_id",
    "total_amount", "currency", "transaction_type", "order_id", "amount_type",
    "amount_description", "amount", "posted_date", "sku",
)
STATEMENT_REJECT_COLUMNS = (
    "source_file", "line_no", "period", "country", "settlement_id",
    "raw_total_amount", "raw_amount", "reason",
)
STAGED_ORDER_LINE_COLUMNS = (
    "source_file", "line_no", "period", "txn_internal_id", "document_number",
    "order_id", "name", "type", "item", "quantity", "amount",
)
STAGED_PAYMENT_COLUMNS = (
    "source_file", "line_no", "period", "name", "order_id", "type", "amount",
    "account_internal_id", "date",
)
LEDGER_REJECT_COLUMNS = ("source_file", "line_no", "period", "raw_amount", "reason")

BLOCK = 1000  # lines


def with_run(df: DataFrame) -> DataFrame:
    """Add period and country read from source_file."""
    return df.withColumns({
        "period": period_of(F.col("source_file")),
        "country": country_of(F.col("source_file")),
    })


def drop_repeated_headers(settlement_lines: DataFrame) -> DataFrame:
    """Remove header lines repeated inside report files."""
    return settlement_lines.filter(
        ~F.col("settlement_id").eqNullSafe(F.lit(SETTLEMENT_HEADER_ID)))


def one_copy_per_line(df: DataFrame) -> DataFrame:
    """Keep one copy of lines delivered more than once.

    Copies are equal in every column. They are looked for within blocks of
    neighbouring lines of a file. So the lines of an order stay together, and
    compress well both in the shuffle and in tables that are written from it.
    """
    blocks = df.withColumn("_block", F.floor(F.col("line_no") / BLOCK))
    return blocks.repartition("source_file", "_block").distinct().drop("_block")


def stage_settlement_lines(settlement_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed statement lines and their rejects.

    Header lines are dropped, redelivered lines kept once, the run attached
    from the file path and amounts read with a decimal comma or point.
    """
    return stage_settlement_lines_unique(
        one_copy_per_line(drop_repeated_headers(settlement_lines)))


def stage_settlement_lines_unique(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging of lines already free of headers and copies (batch or stream)."""
    return split_rejects(parse_settlement_lines(lines))


def parse_settlement_lines(lines: DataFrame) -> DataFrame:
    """Lines with their run, parsed amounts and, for rejects, a reason."""
    parsed = with_run(lines).withColumns({
        "period_label": period_label(F.col("period"), F.col("country")),
        "raw_total_amount": F.col("total_amount"),
        "raw_amount": F.col("amount"),
        "total_amount": parse_decimal_comma(F.col("total_amount")),
        "amount": parse_decimal_comma(F.col("amount")),
    })
    bad_amount = F.col("raw_amount").isNotNull() & F.col("amount").isNull()
    bad_total = F.col("raw_total_amount").isNotNull() & F.col("total_amount").isNull()
    return parsed.withColumn(
        "reason",
        F.when(bad_amount & bad_total, F.lit("unparseable amount and total_amount"))
        .when(bad_amount, F.lit("unparseable amount"))
        .when(bad_total, F.lit("unparseable total_amount")))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged lines and the rejects of parsed settlement lines."""
    staged = parsed.filter(F.col("reason").isNull()).select(*STAGED_STATEMENT_COLUMNS)
    rejects = parsed.filter(F.col("reason").isNotNull()).select(*STATEMENT_REJECT_COLUMNS)
    return staged, rejects


def stage_ledger_order_lines(ledger_order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ledger order lines (accounting-format amounts) and rejects."""
    parsed = ledger_order_lines.withColumns({
        "period": period_of(F.col("source_file")),
        "raw_amount": F.col("amount"),
        "amount": parse_accounting_amount(F.col("amount")),
    })
    bad = F.col("raw_amount").isNotNull() & F.col("amount").isNull()
    staged = parsed.filter(~bad).select(*STAGED_ORDER_LINE_COLUMNS)
    rejects = (parsed.filter(bad)
               .withColumn("reason", F.lit("unparseable amount"))
               .select(*LEDGER_REJECT_COLUMNS))
    return staged, rejects


def is_payment_header() -> Column:
    """Whether a payment report line holds the column titles."""
    return (F.col("name") == PAYMENT_HEADER_NAME) & (F.col("type") == PAYMENT_HEADER_TYPE)


def payment_report_bodies(ledger_payment_lines: DataFrame) -> DataFrame:
    """Data rows of each payment report file.

    Each file opens with a preamble and a header row (the first row whose
    name is 'Name' and type is 'Type'); that row and everything before it
    are dropped, and a file without a header contributes nothing. The header
    positions are one row per file, a table AQE broadcasts at run time, so a
    large file is never pulled into one task.
    """
    headers = (ledger_payment_lines
               .filter(is_payment_header())
               .groupBy("source_file")
               .agg(F.min("line_no").alias("header_line_no")))
    return (ledger_payment_lines.join(headers, "source_file", "inner")
            .filter(F.col("line_no") > F.col("header_line_no"))
            .drop("header_line_no"))


def stage_ledger_payment_lines(ledger_payment_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ledger payments (memo is the order id) and rejects."""
    parsed = payment_report_bodies(ledger_payment_lines).withColumns({
        "period": period_of(F.col("source_file")),
        "order_id": F.col("memo"),
        "raw_amount": F.col("amount"),
        "amount": parse_grouped_number(F.col("amount")),
    })
    bad = F.col("raw_amount").isNotNull() & F.col("amount").isNull()
    staged = parsed.filter(~bad).select(*STAGED_PAYMENT_COLUMNS)
    rejects = (parsed.filter(bad)
               .withColumn("reason", F.lit("unparseable amount"))
               .select(*LEDGER_REJECT_COLUMNS))
    return staged, rejects


def run_directory(staged_statement: DataFrame, run_countries: DataFrame) -> DataFrame:
    """One row per run with its label and country configuration.

    Fails the job when a run's country has no configuration row or several.
    """
    runs = staged_statement.select("period", "country").distinct()
    config = unique_keys(run_countries, "country", "run_countries").select(
        F.col("country").alias("cfg_country"), "region_label", "recon_variant",
        "levy_account_id")
    joined = runs.join(config, runs["country"] == config["cfg_country"], "left")
    missing = F.col("cfg_country").isNull()
    return joined.select(
        "period", "country",
        period_label(F.col("period"), F.col("country")).alias("period_label"),
        F.when(missing, F.raise_error(F.concat(
            F.lit("no configuration for country "), F.coalesce(F.col("country"), F.lit("NULL")))))
        .otherwise(F.col("region_label")).cast("string").alias("region_label"),
        "recon_variant", "levy_account_id")


def duplicate_deliveries(settlement_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return (with_run(settlement_lines)
            .groupBy("source_file", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("period").alias("period"),
                 F.first("country").alias("country"))
            .filter(F.col("copies") > 1)
            .select("period", "country", "source_file", "line_no", "copies"))


def merge_staged(existing: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert staged rows keyed by (source_file, line_no): a key present in
    the delivery replaces the existing row, new keys are added and nothing is
    deleted. Merging the same delivery twice gives the same table."""
    kept = existing.join(delivery.select("source_file", "line_no"),
                         ["source_file", "line_no"], "left_anti")
    return kept.unionByName(delivery)
