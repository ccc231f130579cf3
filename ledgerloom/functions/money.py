"""Parsers that turn delivered amount text into money.

Each parser is a Column expression, so it runs inside Spark's generated code
for every row; regular expressions, which are slow, are left to values in
parentheses. A value that is present but cannot be read yields null; the
staging jobs route such rows to a reject table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.config import MONEY

# Characters removed from ledger amounts: thousands separators, the currency
# signs $ £ €, and the three characters a UTF-8 euro sign becomes when it is
# read as Latin-1 (â, U+0082, ¬). The text "Can" of "Can$" is removed too.
_ACCOUNTING_NOISE = ",$£€â\u0082¬"
_SPACES = " \t\n\x0b\f\r"


def strip_spaces(c: Column) -> Column:
    """Remove white space at both ends (tabs and line breaks included)."""
    return F.btrim(c, F.lit(_SPACES))


def to_money(c: Column) -> Column:
    """Read text as decimal(18,2); unreadable text gives null."""
    return c.try_cast(MONEY)


def parse_decimal_comma(c: Column) -> Column:
    """Settlement amounts: trimmed, a decimal comma read as a point.

    ' -12,34 ' gives -12.34 and '12.34' gives 12.34. A value with a thousands
    separator such as '1.234,56' becomes '1.234.56' and does not parse.
    """
    return to_money(F.replace(strip_spaces(c), F.lit(","), F.lit(".")))


def parse_grouped_number(c: Column) -> Column:
    """Payment amounts: ',' thousands separators removed ('1,234.50')."""
    return to_money(F.replace(strip_spaces(c), F.lit(","), F.lit("")))


def parse_accounting_amount(c: Column) -> Column:
    """Ledger order amounts in accounting format.

    Currency signs, thousands commas and mis-decoded euro bytes are removed,
    a value wrapped in parentheses is negative and a leading '--' counts as
    a single minus: '$1,234.50' gives 1234.50, '($8.00)' and '(-8.00)' give -8.00.
    """
    s = strip_spaces(F.translate(F.replace(c, F.lit("Can"), F.lit("")), _ACCOUNTING_NOISE, ""))
    wrapped = s.startswith("(") & s.rlike(r"^\(.*\)$")
    inner = F.when(wrapped, strip_spaces(F.regexp_extract(s, r"^\((.*)\)$", 1))).otherwise(s)
    inner = F.when(inner.startswith("--"), F.substring(inner, 2, 1 << 30)).otherwise(inner)
    value = to_money(inner)
    return F.when(wrapped, -F.abs(value)).otherwise(value)


def money_sum(c: Column) -> Column:
    """Sum of money that counts nulls as 0 and keeps two places."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def round_money(c: Column) -> Column:
    """Round half up to cents."""
    return F.round(c, 2).cast(MONEY)
