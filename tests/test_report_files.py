"""Raw report files: scanning, and loading them into staged tables."""

from decimal import Decimal

import pytest

from ledgerloom.plans import file_loads
from ledgerloom.sources.report_files import scan_payment_report_files, scan_settlement_files

FILES = "source_file string, content binary"
UK, US = "statements/Marketplace 04 - 2026/UK/S1.txt", "statements/Marketplace 04 - 2026/US/S2.txt"
LEDGER = "ledger/Marketplace 04 - 2026/payments.csv"

# Made-up reports in two layouts, with quotes, a repeated header and bad amounts.
STATEMENTS = [
    (UK, ('settlement-id\tother\tamount-description\tamount\tsku\r\n'
          'S1\tx\t"""Prime"" fee €"\t-1,50\t n/a \r\n\r\nS1\t\t5" cut\r\nsettlement-id\tother\tamount-description\r\n'
          ).encode("iso-8859-15")),
    (US, b'amount\tsettlement-id\n2.25\tS2\nabc\tS2\n\tS2'),
    ("empty.txt", b""),
]
PAYMENTS = [
    (LEDGER, b'Made Up Ltd\n"Payments, Refunds"\n\nType,Memo,Name,Amount (Foreign Currency)\n'
             b'Payment,O1,"C1 ""North"", Ltd","1,200.50"\nPayment,,C2,x\n'),
    ("plain.csv", b"Only,text\n"),
]


def test_statement_lines(spark):
    rows = scan_settlement_files(spark.createDataFrame(STATEMENTS, FILES)).collect()
    found = {(r.source_file, r.line_no): (r.settlement_id, r.amount_description, r.amount, r.sku) for r in rows}
    assert len(rows) == 6 and found == {
        (UK, 2): ("S1", '"Prime" fee €', "-1,50", " n/a "),
        (UK, 4): ("S1", '5" cut', None, None),
        (UK, 5): ("settlement-id", "amount-description", None, None),
        (US, 2): ("S2", None, "2.25", None),
        (US, 3): ("S2", None, "abc", None),
        (US, 4): ("S2", None, None, None)}


def test_payment_lines(spark):
    rows = scan_payment_report_files(spark.createDataFrame(PAYMENTS, FILES)).collect()
    found = {(r.source_file, r.line_no): (r.name, r.memo, r.type, r.amount, r.date) for r in rows}
    assert len(rows) == 7 and found == {
        (LEDGER, 1): ("Made Up Ltd", None, None, None, None),
        (LEDGER, 2): ("Payments, Refunds", None, None, None, None),
        (LEDGER, 3): (None, None, None, None, None),
        (LEDGER, 4): ("Name", "Memo", "Type", "Amount (Foreign Currency)", None),
        (LEDGER, 5): ('C1 "North", Ltd', "O1", "Payment", "1,200.50", None),
        (LEDGER, 6): ("C2", None, "Payment", "x", None),
        ("plain.csv", 1): ("Only", None, None, None, None)}


def test_loads_count_once(spark, tmp_path, monkeypatch):
    statements, payments = (spark.createDataFrame(rows, FILES) for rows in (STATEMENTS, PAYMENTS))
    root = str(tmp_path / "load")
    file_loads.load_files(spark, {"statement": statements.limit(1), "payments": payments.limit(0)}, root)

    def stop(path):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(file_loads, "period_of", stop)
        with pytest.raises(KeyboardInterrupt):
            file_loads.load_files(spark, {"statement": statements, "payments": payments}, root)
    for _ in range(2):
        audit = file_loads.load_files(spark, {"statement": statements, "payments": payments}, root)
        assert sorted(map(tuple, audit.collect())) == sorted([
            ("payments", LEDGER, "04.2026", 6, 1, 1, Decimal("1200.50")),
            ("payments", "plain.csv", None, 1, 0, 0, Decimal("0.00")),
            ("statement", "empty.txt", None, 0, 0, 0, Decimal("0.00")),
            ("statement", UK, "04.2026", 3, 2, 0, Decimal("-1.50")),
            ("statement", US, "04.2026", 3, 2, 1, Decimal("2.25"))], key=lambda r: r[:2])
        assert file_loads.read_loaded(spark, root, "staged_statement", "source_file string").count() == 4
        assert file_loads.read_loaded(spark, root, "rejects_payments", "raw_amount string").first().raw_amount == "x"
