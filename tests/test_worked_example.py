"""One US run built by hand, closed end to end.

All names, orders and amounts below are made up for the test. Expected
values were worked out by hand from the posting rules.
"""

from decimal import Decimal

import pytest

from ledgerloom.config import ReconConfig
from ledgerloom.plans.close import MonthlyClose
from ledgerloom.sources.tables import TABLE_COLUMNS

STATEMENT_FILE = "statements/Marketplace 04 - 2026/US/S1.txt"
ORDERS_FILE = "ledger/Marketplace 04 - 2026/orders_1.csv"
PAYMENTS_FILE = "ledger/Marketplace 04 - 2026/payments_1.csv"

STATEMENT = [
    ("Order", "O1", "ItemPrice", "Principal", "100.00", "X.AB100-FBA"),
    ("Order", "O1", "ItemPrice", "Tax", "8.00", "X.AB100-FBA"),
    ("Order", "O1", "ItemWithheldTax", "MarketplaceFacilitatorTax-Principal", "-8.00", "X.AB100-FBA"),
    ("Order", "O1", "ItemFees", "Commission", "-15.00", "X.AB100-FBA"),
    ("Order", "O1", "ItemFees", "FBAPerUnitFulfillmentFee", "-5.00", "X.AB100-FBA"),
    ("Order", "O2", "ItemPrice", "Principal", "50.00", "B0000002"),
    ("Order", "O2", "Promotion", "Principal", "-5.00", "B0000002"),
    ("Order", "O2", "ItemFees", "Commission", "-7.00", "B0000002"),
    ("Order", "O2", "ItemFees", "FBAPerUnitFulfillmentFee", "-4.00", "B0000002"),
    ("Order", "O3", "ItemPrice", "Principal", "60.00", "ZZ9"),
    ("Order", "O3", "ItemFees", "Commission", "-9.00", "ZZ9"),
    ("Refund", "O4", "ItemPrice", "Principal", "-30.00", "AB100"),
    ("Order", "O5", "ItemPrice", "Principal", "40.00", "AB100"),
    ("Refund", "O5", "ItemPrice", "Principal", "-40.00", "AB100"),
    ("Order", "O6", "ItemPrice", "Principal", "70.00", "AB100"),
    ("Order", "O7", "ItemPrice", "Principal", "200.00", "CD200"),
    ("Order", "O8", "ItemPrice", "Principal", "25.00", "CD200"),
    ("Refund", "O9", "ItemPrice", "Principal", "-20.00", "CD200"),
    ("Refund", "O10", "ItemPrice", "Principal", "-45.00", "CD200"),
    ("Other", "O1", "Inventory", "REVERSAL_REIMBURSEMENT", "10.00", "AB100"),
    ("Other", "O2", "Inventory", "COMPENSATED_CLAWBACK", "-3.00", "CD200"),
    ("Other", None, "Other", "Storage Fee", "-12.00", None),
    ("Other", None, "Other", "Mystery Fee", "-2.00", None),
]
LEDGER_ORDERS = [
    (101, "O1", "C1 North", "Sales Order", "PRD1", "$100.00"),
    (101, "O1", "Tax Vendor", "Sales Order", "AVATAX", "$8.00"),
    (102, "O2", "C2 South", "Sales Order", "PRD2", "$44.50"),
    (103, "O3", "C1 North", "Sales Order", "PRD3", "$60.00"),
    (104, "O4", "C2 South", "Sales Order", "PRD1", "$30.00"),
    (105, "O5", "C1 North", "Sales Order", "PRD1", "$40.00"),
    (205, "O5", "C1 North", "Credit Memo", "PRD1", "($40.00)"),
    (106, "O6", "C2 South", "Sales Order", "PRD1", "$50.00"),
    (107, "O7", "C1 North", "Sales Order", "PRD2", "$170.00"),
    (109, "O9", "C1 North", "Sales Order", "PRD2", "$20.00"),
    (110, "O10", "C2 South", "Sales Order", "PRD1", "$20.00"),
    (110, "O10", "C2 South", "Sales Order", "PRD2", "$25.00"),
]
PAYMENTS = [("O1", "Payment", "108.00"), ("O2", "Payment", "44.50"), ("O4", "Payment", "30.00"),
            ("O5", "Payment", "40.00"), ("O6", "Payment", "50.00"), ("O7", "Payment", "170.00"),
            ("O9", "Payment", "20.00"), ("O9", "Customer Refund", "-20.00")]


def _write(spark, folder, name, rows):
    cols = TABLE_COLUMNS[name]
    spark.createDataFrame(rows, schema=_schema(name)).select(*cols) \
        .write.parquet(f"{folder}/{name}.parquet")


def _schema(name):
    longs = {"line_no", "txn_internal_id", "quantity"}
    return ", ".join(f"{c} {'long' if c in longs else 'string'}" for c in TABLE_COLUMNS[name])


@pytest.fixture(scope="module")
def close(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    statement = [(STATEMENT_FILE, 2, "S1", "358.00", "USD", None, None, None, None, None,
                  None, None)]
    statement += [(STATEMENT_FILE, i + 3, "S1", None, None, t, o, at, d, a, "2026-04-10", s)
                  for i, (t, o, at, d, a, s) in enumerate(STATEMENT)]
    # A repeated header line and a redelivered copy of line 3.
    statement.append((STATEMENT_FILE, 99, "settlement-id", "total-amount", "currency",
                      "transaction-type", "order-id", "amount-type", "amount-description",
                      "amount", "posted-date", "sku"))
    statement.append(statement[1])
    _write(spark, folder, "settlement_lines", statement)
    _write(spark, folder, "ledger_order_lines", [
        (ORDERS_FILE, i + 2, t, f"SO{t}", "4/1/2026", o, n, ty, it, 1, a)
        for i, (t, o, n, ty, it, a) in enumerate(LEDGER_ORDERS)])
    preamble = [(PAYMENTS_FILE, i + 1, "Report title" if i == 0 else None, None, None, None,
                 None, None) for i in range(6)]
    header = [(PAYMENTS_FILE, 7, "Name", "Memo", "Type", "Amount", "Account", "Date")]
    body = [(PAYMENTS_FILE, i + 8, "C1 North", o, t, a, "117", "4/2/2026")
            for i, (o, t, a) in enumerate(PAYMENTS)]
    _write(spark, folder, "ledger_payment_lines", preamble + header + body)
    _write(spark, folder, "product_catalog", [
        ("AB100", "B0000001", "Lamp", "Alpha", "Lighting", "501", "PRD1"),
        ("CD200", "B0000002", "Mug", "Beta", "Kitchen", "502", "PRD2")])
    _write(spark, folder, "customer_codes", [("C1", "9001", "North"), ("C2", "9002", "South")])
    _write(spark, folder, "fee_accounts", [
        ("Storage Fee", "620101 - Storage", "350"),
        ("Commission", "640101 - Marketplace Fees", "525"),
        ("FBAPerUnitFulfillmentFee", "610102 - Marketplace Freight", "512"),
        ("COMPENSATED_CLAWBACK", "410101 - Revenue", "54"),
        ("REVERSAL_REIMBURSEMENT", "410101 - Revenue", "54")])
    _write(spark, folder, "brand_routes", [("Alpha", "525"), ("Multi-Brand", "525"),
                                           ("Beta", "526")])
    _write(spark, folder, "tax_counterparties", [("Tax Vendor",)])
    _write(spark, folder, "run_countries", [
        ("US", "United States", "Americas : NAM : United States", "facilitator_tax", "54")])
    return MonthlyClose.from_folder(spark, folder, ReconConfig(correct_sum_check=True))


def _d(x):
    return Decimal(x).quantize(Decimal("0.01"))


def test_recon(close):
    got = {r["order_id"]: (r["grand_total"], r["sale"], r["credit"], r["tax_adjust"],
                           r["delta"], r["band"], r["reason"])
           for r in close.reconcile_orders.collect()}
    expected = {
        "O1": ("100", "108", "0", "8", "0", "matched", None),
        "O2": ("45", "44.5", "0", "0", "0.5", "white", None),
        "O3": ("60", "0", "0", "0", "60", "red", "Missing Payment"),
        "O4": ("-30", "0", "0", "0", "-30", "red", "Missing Refund"),
        "O5": ("0", "40", "0", "0", "-40", "red", "Missing Refund"),
        "O6": ("70", "50", "0", "0", "20", "white", None),
        "O7": ("200", "170", "0", "0", "30", "red", "Base Price Delta"),
        "O9": ("-20", "0", "-20", "0", "0", "matched", None),
        "O10": ("-45", "0", "0", "0", "-45", "red", "Missing Refund"),
    }
    assert got == {k: tuple(_d(x) for x in v[:5]) + v[5:] for k, v in expected.items()}


def test_exceptions(close):
    assert [(r["order_id"], r["amount"]) for r in close.missing_customer_ids.collect()] == [
        ("O8", _d("25"))]
    assert [r["resolved_sku"] for r in close.unmatched_skus.collect()] == ["ZZ9"]
    unmapped = {r["amount_description"] for r in close.unmapped_fees.collect()
                if not r["is_order_component"]}
    assert unmapped == {"Mystery Fee"}
    assert [r["order_id"] for r in close.pending_receipts.collect()] == ["O5"]


def test_payment_journal(close):
    lines = close.post_payment_journal.collect()
    assert len(lines) == 10
    plug = [r for r in lines if r["line_role"] == "plug"][0]
    assert (plug["dr"], plug["cr"], plug["account_id"]) == (_d("380"), _d("0"), "742")
    levies = {r["line_role"]: (r["dr"], r["cr"]) for r in lines if r["line_role"].endswith("levy")}
    assert levies == {"white_levy": (_d("0"), _d("20.5")), "red_levy": (_d("25"), _d("0"))}
    sale = [r for r in lines if r["order_id"] == "O1"][0]
    assert sale["memo"] == "Record Marketplace Payment - Marketplace 04.2026US O1"
    assert sale["external_id"] == "Marketplace 04.2026US"


def test_fee_journal(close):
    lines = close.post_fee_journal.collect()
    assert len(lines) == 10
    brand = {(r["brand"], r["line_role"]): r["dr"] for r in lines
             if r["line_role"] in ("commission", "fulfillment")}
    assert brand == {("Alpha", "commission"): _d("15"), ("Alpha", "fulfillment"): _d("5"),
                     ("Beta", "commission"): _d("7"), ("Beta", "fulfillment"): _d("4"),
                     ("Multi-Brand", "commission"): _d("9"),
                     ("Multi-Brand", "fulfillment"): _d("0")}
    plug = [r for r in lines if r["line_role"] == "plug"][0]
    assert (plug["dr"], plug["cr"]) == (_d("0"), _d("45"))
    assert plug["external_id"] == "Marketplace 04.2026US\\JE2"


def test_sum_check_and_correction(close):
    check = close.sum_check.first()
    assert (check["target_1"], check["target_2"], check["overall"]) == (
        _d("413"), _d("-55"), _d("358"))
    assert (check["diff_je1"], check["diff_je2"], check["overall_difference"]) == (
        _d("-33"), _d("10"), _d("-23"))
    fixed = close.correct_sum_check.first()
    assert (fixed["corrected_journal"], fixed["correction"], fixed["new_overall_difference"]) == (
        "JE1", _d("-23"), _d("0"))
    corrected = close.corrected_journals.collect()
    plug = [r for r in corrected if r["journal"] == "JE1" and r["line_role"] == "plug"][0]
    assert plug["dr"] == _d("403")
    balance = {r["journal"]: r["balanced"] for r in close.balance_check.collect()}
    assert balance == {"JE1": True, "JE2": True}


def test_returns(close):
    manual = sorted(r["txn_internal_id"] for r in close.manual_rma_entries.collect())
    assert manual == [104, 110]
    assert [r["txn_internal_id"] for r in close.rma_upload.collect()] == [104]


def test_staging_counts(close):
    counts = {r["stage"]: r["row_count"] for r in close.stage_row_counts.collect()}
    assert counts["raw"] == 26 and counts["staged"] == 24 and counts["rejected"] == 0
    assert counts["enriched"] == counts["staged"]
    assert counts["je1_lines"] == 10 and counts["je2_lines"] == 10
