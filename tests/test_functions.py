"""Column functions on hand-made values, including odd ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    parse_accounting_amount,
    parse_decimal_comma,
    parse_grouped_number,
)
from ledgerloom.functions.runs import country_of, period_label, period_of
from ledgerloom.functions.skus import strip_sku_affixes


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decimal_comma(spark):
    got = _apply(spark, parse_decimal_comma, [" -12,34 ", "12.34", "1.234,56", "n/a", None])
    assert got == [Decimal("-12.34"), Decimal("12.34"), None, None, None]


def test_grouped_number(spark):
    got = _apply(spark, parse_grouped_number, ["1,234.50", "-20.00", "x"])
    assert got == [Decimal("1234.50"), Decimal("-20.00"), None]


def test_accounting_amount(spark):
    # Mis-decoded euro sign: the UTF-8 bytes of '€' read as Latin-1 (made up for the test).
    mojibake = "(â\u0082¬12.00)"
    values = ["$1,234.50", "($8.00)", "Can$5.00", "£3.10", "n/a", mojibake, "--4.00", None]
    got = _apply(spark, parse_accounting_amount, values)
    assert got == [Decimal("1234.50"), Decimal("-8.00"), Decimal("5.00"), Decimal("3.10"),
                   None, Decimal("-12.00"), Decimal("-4.00"), None]


def test_run_from_path(spark):
    df = spark.createDataFrame(
        [("statements/Marketplace 04 - 2026/US/1.txt",), ("ledger/Marketplace 12 - 2026/o.csv",),
         ("elsewhere/file.txt",)], "p string")
    rows = df.select(period_of(F.col("p")), country_of(F.col("p")),
                     period_label(period_of(F.col("p")), country_of(F.col("p")))).collect()
    assert [tuple(r) for r in rows] == [("04.2026", "US", "Marketplace 04.2026US"),
                                         ("12.2026", None, None), (None, None, None)]


def test_strip_sku_affixes(spark):
    cases = {
        "X.AB100-FBA": ("AB100", 1), "X.AB100": ("AB100", 1), "A-B-C": ("A", 2),
        "PJ-01": ("PJ-01", 0), "PJ-N01": ("PJ-N01", 0), "PJ-01-FBA": ("PJ-01", 1),
        "X.PJ-01": ("PJ", 1), "...": ("...", 0), "plain": ("plain", 0),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    out = df.select("raw", strip_sku_affixes(F.col("raw")).alias("s")).collect()
    got = {r["raw"]: (r["s"]["stripped"], r["s"]["steps"]) for r in out}
    assert got == cases
    nulls = spark.createDataFrame([(None,)], "raw string")
    assert nulls.select(strip_sku_affixes(F.col("raw"))).first()[0] is None
