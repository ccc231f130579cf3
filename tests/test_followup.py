"""Follow-up jobs against brute-force versions on small made-up tables."""

import random
import statistics
from decimal import Decimal

from ledgerloom.operators import followup


def test_fee_anomalies_match_brute_force(spark):
    amounts = {"01": "-10.00", "02": "-11.00", "03": "-9.00", "04": "-10.50", "05": "-80.00"}
    rows = [(f"{m}.2026", "US", "Fee", "Other", "Storage Fee", False, Decimal(a))
            for m, a in amounts.items()]
    # A second type of the same description in one run is summed with it.
    rows.append(("02.2026", "US", "Fee2", "Other", "Storage Fee", False, Decimal("1.00")))
    rows.append(("02.2026", "US", None, None, None, True, Decimal("0")))
    summary = spark.createDataFrame(
        rows, "period string, country string, amount_type string, transaction_type string, "
              "amount_description string, is_total boolean, amount decimal(18,2)")
    accounts = spark.createDataFrame([("Storage Fee", "x", "350")],
                                     "amount_description string, account_name string, "
                                     "account_id string")
    got = {r["period"]: (r["is_anomaly"], r["z_score"])
           for r in followup.fee_anomalies(summary, accounts).collect()}
    totals = {f"{m}.2026": float(a) for m, a in amounts.items()}
    totals["02.2026"] += 1.0
    for period, value in totals.items():
        others = [v for p, v in totals.items() if p != period]
        z = (value - statistics.mean(others)) / statistics.stdev(others)
        assert abs(got[period][1] - z) < 1e-9
        assert got[period][0] == (abs(z) > 3)
    assert got["05.2026"][0] is True


def test_refund_matching_pairs_each_refund_once(spark):
    # Made-up ledger refunds without an order id and statement refunds.
    ledger = spark.createDataFrame(
        [("04.2026", "f", 1, "C1 A", "9001", Decimal("-20.00")),
         ("04.2026", "f", 2, "C1 A", "9001", Decimal("-20.00")),
         ("04.2026", "f", 3, "C1 A", "9001", Decimal("-20.00")),
         ("04.2026", "f", 4, "C2 B", "9002", Decimal("-5.00"))],
        "period string, source_file string, line_no long, name string, "
        "customer_internal_id string, amount decimal(18,2)")
    settled = spark.createDataFrame(
        [("04.2026", "US", "O2", "9001", Decimal("-20.00")),
         ("03.2026", "US", "O1", "9001", Decimal("-20.00")),
         ("04.2026", "US", "O3", "9002", Decimal("-6.00")),
         ("05.2026", "US", "O4", "9002", Decimal("-5.00"))],
        "period string, country string, order_id string, customer_internal_id string, "
        "amount decimal(18,2)")
    got = sorted((r["line_no"], r["order_id"])
                 for r in followup.match_refunds_by_customer(ledger, settled).collect())
    # O4 was settled after the ledger booked the refund, so it is no match.
    assert got == [(1, "O1"), (2, "O2")]


def test_short_and_constant_histories_are_no_anomalies(spark):
    # Fees of one, two and six periods; the last one never changes.
    rows = [(f"0{m}.2026", "US", "Fee", "Other", fee, False, Decimal(amount))
            for fee, months, amount in (("One", 1, "5.00"), ("Two", 2, "7.10"), ("Same", 6, "-3.33"))
            for m in range(1, months + 1)]
    summary = spark.createDataFrame(
        rows, "period string, country string, amount_type string, transaction_type string, "
              "amount_description string, is_total boolean, amount decimal(18,2)")
    accounts = spark.createDataFrame([], "amount_description string, account_name string, account_id string")
    found = followup.fee_anomalies(summary, accounts).collect()
    assert len(found) == 9 and not any(r.is_anomaly for r in found)


def test_refunds_skip_periods_that_do_not_fit(spark):
    ledger = spark.createDataFrame(
        [(f"0{m}.2026", "f", m, "C1 A", "9001", Decimal("-20.00")) for m in (2, 5)],
        "period string, source_file string, line_no long, name string, "
        "customer_internal_id string, amount decimal(18,2)")
    settled = spark.createDataFrame(
        [("03.2026", "US", "O1", "9001", Decimal("-20.00"))],
        "period string, country string, order_id string, customer_internal_id string, amount decimal(18,2)")
    found = followup.match_refunds_by_customer(ledger, settled).collect()
    assert [(r.ledger_period, r.order_id) for r in found] == [("05.2026", "O1")]


SETTLED = "period string, country string, order_id string, customer_internal_id string, amount decimal(18,2)"


def test_refunds_booked_with_their_order_are_left_out(spark):
    # Made-up refunds: O1 and the larger refund of O3 are in the ledger already.
    payments = spark.createDataFrame(
        [("03.2026", "f", 1, "C1 A", "O1", "Customer Refund", Decimal("-20.00")),
         ("03.2026", "f", 2, "C1 A", "O3", "Customer Refund", Decimal("-9.00")),
         ("03.2026", "f", 3, "C1 A", "O2", "Payment", Decimal("20.00")),
         ("05.2026", "f", 4, "C1 A", None, "Customer Refund", Decimal("-20.00"))],
        "period string, source_file string, line_no long, name string, order_id string, type string, "
        "amount decimal(18,2)")
    codes = spark.createDataFrame([("C1", "9001")], "customer_code string, customer_internal_id string")
    settled = spark.createDataFrame(
        [("03.2026", "US", "O1", "9001", Decimal("-20.00")), ("04.2026", "US", "O2", "9001", Decimal("-20.00")),
         ("02.2026", "US", "O3", "9001", Decimal("-4.00")), ("03.2026", "US", "O3", "9001", Decimal("-9.00"))], SETTLED)
    left = followup.refunds_not_booked(settled, payments)
    assert sorted((r.order_id, r.period) for r in left.collect()) == [("O2", "04.2026"), ("O3", "02.2026")]
    found = followup.match_refunds_by_customer(followup.refunds_without_order(payments, codes), left).collect()
    assert [(r.line_no, r.order_id) for r in found] == [(4, "O2")]


def test_many_refunds_of_one_customer_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(followup, "LINES_PART", 7)
    rng = random.Random(6)
    booked = [(f"{rng.randint(1, 9):02}.2026", rng.choice("fg"), i, "C1 A", "9001", Decimal(rng.choice([-5, -6])))
              for i in range(90)]
    refunds = [(f"{rng.randint(1, 9):02}.2026", rng.choice(["US", "CA"]), f"{rng.randrange(999):03}-{i:07}", "9001",
                Decimal(rng.choice([-5, -6]))) for i in range(80)]
    ledger = spark.createDataFrame(booked, "period string, source_file string, line_no long, name string, "
                                           "customer_internal_id string, amount decimal(18,2)")
    found = followup.match_refunds_by_customer(ledger, spark.createDataFrame(refunds, SETTLED)).collect()
    left, expected = sorted(refunds), set()
    for period, _, line, _, _, amount in sorted(booked):
        first = next((r for r in left if r[4] == amount and r[0] <= period), None)
        if first:
            left.remove(first)
            expected.add((line, first[2]))
    assert len(found) == len(expected) and {(r.line_no, r.order_id) for r in found} == expected
