"""Operators on small hand-built tables, each with odd rows."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import customers, insights, products, reconcile, staging
from ledgerloom.operators.ranking import dense_rank_desc


def test_resolve_skus_rules(spark):
    catalog = spark.createDataFrame(
        [("AB100", "B0000001"), ("AB10", "B0000009"), ("CD200", "B0000002"), ("EF300", None),
         ("GH-N01", "B0000003")], "sku string, asin string")
    raw = spark.createDataFrame(
        [("AB100",), ("xAB100x",), ("X.AB100-FBA",), ("B0000002",), ("zzEF300zz",), ("Q.Z-1",),
         ("XAB100N01",), ("EF300",)], "raw_sku string")
    got = {r["raw_sku"]: (r["sku"], r["cleaned"])
           for r in products.resolve_skus(raw, catalog).collect()}
    assert got == {
        "AB100": ("AB100", False), "xAB100x": ("AB100", True), "X.AB100-FBA": ("AB100", True),
        "B0000002": ("CD200", True),
        # EF300 has no ASIN, so it takes no part in substring matching.
        "zzEF300zz": ("zzEF300zz", False),
        "Q.Z-1": ("Z", False),
        # A raw SKU ending in N01 is never replaced by a substring match.
        "XAB100N01": ("XAB100N01", False),
        "EF300": ("EF300", False),
    }


def test_duplicate_catalog_sku_fails(spark):
    catalog = spark.createDataFrame([("AB1", "B1"), ("AB1", "B2")], "sku string, asin string")
    raw = spark.createDataFrame([("AB1",)], "raw_sku string")
    with pytest.raises(Exception, match="duplicate sku"):
        products.resolve_skus(raw, products.validated_catalog(catalog)).collect()


def test_last_distinct_name_rule(spark):
    lines = spark.createDataFrame(
        [("f1", 1, "01.2026", "O1", "A"), ("f1", 2, "01.2026", "O1", "B"),
         ("f1", 3, "01.2026", "O1", "A"),
         ("f1", 4, "01.2026", "O2", "A"), ("f1", 5, "01.2026", "O2", "A"),
         ("f1", 6, "01.2026", "O2", "B"),
         ("f2", 1, "01.2026", "O3", "C"), ("f2", 2, "01.2026", "O3", None),
         ("f2", 3, "01.2026", "O4", "Tax Vendor"), ("f2", 4, "01.2026", None, "D")],
        "source_file string, line_no long, period string, order_id string, name string")
    taxes = spark.createDataFrame([("Tax Vendor",)], "name string")
    got = {r["order_id"]: r["name"]
           for r in customers.order_customer_names(lines, taxes).collect()}
    assert got == {"O1": "B", "O2": "B", "O3": None}


def test_attach_customers_keeps_rows(spark):
    lines = spark.createDataFrame(
        [("f", 1, "01.2026", "O1"), ("f", 2, "01.2026", None), ("f", 3, "01.2026", "O9")],
        "source_file string, line_no long, period string, order_id string")
    names = spark.createDataFrame([("01.2026", "O1", "C1 North")],
                                  "period string, order_id string, name string")
    codes = spark.createDataFrame([("C1", "9001"), ("C2 ", "9002")],
                                  "customer_code string, customer_internal_id string")
    out = customers.attach_customers(lines, customers.order_customers(names, codes), codes)
    got = {r["line_no"]: (r["name"], r["customer_code"], r["customer_internal_id"])
           for r in out.collect()}
    assert got == {1: ("C1 North", "C1", "9001"),
                   2: ("CUSTOMER_NAME_MISSING", "CUSTOMER_NAME_MISSING", None),
                   3: ("CUSTOMER_NAME_MISSING", "CUSTOMER_NAME_MISSING", None)}


def test_duplicate_customer_code_fails(spark):
    names = spark.createDataFrame([("01.2026", "O1", "C1 North")],
                                  "period string, order_id string, name string")
    codes = spark.createDataFrame([("C1", "1"), ("C1", "2")],
                                  "customer_code string, customer_internal_id string")
    with pytest.raises(Exception, match="duplicate customer_code"):
        customers.order_customers(names, codes).collect()


@pytest.mark.parametrize("delta,band", [("0.00", "matched"), ("20.00", "white"),
                                        ("-20.00", "white"), ("20.01", "red"),
                                        ("-20.01", "red")])
def test_bands(spark, delta, band):
    df = spark.createDataFrame([(delta,)], "d string").select(
        F.col("d").cast("decimal(18,2)").alias("d"))
    assert df.select(reconcile.band_of(F.col("d"), 20)).first()[0] == band


@pytest.mark.parametrize("g,p,sale,credit,d,reason", [
    ("60", "60", "0", "0", "60", "Missing Payment"),
    ("-30", "-30", "0", "0", "-30", "Missing Refund"),
    ("200", "200", "170", "0", "30", "Base Price Delta"),
    ("0", "0", "80", "-30", "-50", "Refund less than total amount"),
    ("30", "30", "100", "0", "-70", "Unknown Error: Check Delta"),
    ("-30", "-30", "80", "-80", "-30", "Purchase in previous period's Marketplace Statement"),
])
def test_red_reasons(spark, g, p, sale, credit, d, reason):
    cols = [F.col(c).cast("decimal(18,2)") for c in ("g", "p", "s", "c", "d")]
    df = spark.createDataFrame([(g, p, sale, credit, d)], "g string, p string, s string, "
                               "c string, d string").select(*[c.alias(n) for c, n in
                                                              zip(cols, "gpscd")])
    got = df.select(reconcile.red_reason(F.col("g"), F.col("p"), F.col("s"), F.col("c"),
                                         F.col("d"))).first()[0]
    assert got == reason


def test_dense_rank_matches_window(spark):
    values = [(i, None if v is None else float(v))
              for i, v in enumerate([5, 3, 5, 1, None, 9, 3, 3, 7, 0])]
    df = spark.createDataFrame(values, "id long, v double")
    got = {r["id"]: r["rank"] for r in dense_rank_desc(df, "v", "rank", partitions=3).collect()}
    brute = {}
    distinct = sorted({v for _, v in values if v is not None}, reverse=True)
    for i, v in values:
        brute[i] = None if v is None else distinct.index(v) + 1
    assert got == brute


def test_heavy_skus_exact_counts(spark):
    rows = ([("01.2026", "US", "HOT")] * 50 + [("01.2026", "US", f"S{i}") for i in range(50)]
            + [("01.2026", "US", None)] * 10)
    df = spark.createDataFrame(rows, "period string, country string, sku string")
    got = {r["sku"]: r["approx_lines"] for r in insights.approx_heavy_skus(df).collect()}
    assert got == {"HOT": 50}


def test_heavy_skus_count_the_statement_once(spark, tmp_path):
    # Made-up lines; those without a SKU count as lines of their run.
    lines = [("01.2026", "US", "A" if i < 3 else None) for i in range(200)] + [("01.2026", "CA", "B")]
    spark.createDataFrame(lines, "period string, country string, sku string").write.parquet(str(tmp_path / "lines"))
    found = insights.approx_heavy_skus(spark.read.parquet(str(tmp_path / "lines")))
    assert sorted(map(tuple, found.collect())) == [("01.2026", "CA", "B", 1), ("01.2026", "US", "A", 3)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_neighbouring_lines_stay_together(spark):
    # Made-up lines, each delivered twice.
    lines = spark.range(4000).selectExpr("concat('f', id % 2) AS source_file", "id AS line_no", "cast(id AS string) AS amount")
    kept = staging.one_copy_per_line(lines.union(lines))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, lines.collect()))
    places = kept.selectExpr("source_file", "line_no div 1000 AS block", "spark_partition_id() AS place").distinct()
    assert places.count() == 8
