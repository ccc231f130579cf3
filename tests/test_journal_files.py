"""Versions of import files, and entries for restated journals."""

import glob
from decimal import Decimal

from ledgerloom.operators.journals import EXPORT_HEADERS, restatement_entries
from ledgerloom.plans import journal_files

LINE = {"journal": "JE2", "status": "BALANCED", "line_seq": 3, "position": "", "dr": Decimal("0.00")}


def journal(spark, *lines):
    """Journal lines made up for the tests: period, country, cr and other columns."""
    texts = [c for c, _ in EXPORT_HEADERS if c not in ("dr", "cr")]
    schema = ("period string, country string, journal string, status string, line_seq long, position string, "
              "dr decimal(18,2), cr decimal(18,2), " + ", ".join(f"{c} string" for c in texts))
    names = [part.split()[0] for part in schema.replace("decimal(18,2)", "decimal").split(", ")]
    rows = [LINE | {"period": period, "country": country, "cr": Decimal(cr)} | more for period, country, cr, more in lines]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def imported_lines(spark, root):
    """The file lines that would be imported, by run."""
    return {(r.period, r.country): [line for path in sorted(glob.glob(f"{r.folder}/**/*.csv", recursive=True))
                                    for line in open(path, encoding="utf-8").read().splitlines()[1:]]
            for r in journal_files.files_to_import(spark, root).collect()}


def test_newer_files_replace_those_of_the_same_run(spark, tmp_path):
    root = str(tmp_path / "import")
    assert imported_lines(spark, root) == {}
    journal_files.publish(journal(spark, ("04.2026", "US", "1", {"status": "UNBALANCED"}), ("04.2026", "CA", "2", {})), root)
    journal_files.publish(journal(spark, ("04.2026", "US", "3", {})), root)
    found = imported_lines(spark, root)
    assert {run: [line.split(",")[3] for line in lines] for run, lines in found.items()} == {
        ("04.2026", "US"): ["3.00"], ("04.2026", "CA"): ["2.00"]}


def test_fee_lines_stay_in_posting_order(spark, tmp_path):
    root = str(tmp_path / "import")
    order = [(1, "A commission"), (1, "A fulfillment"), (1, "B commission"), (2, "f 2"), (2, "f 3"), (3, "x"), (5, None)]
    lines = [("04.2026", "US", str(n), {"line_seq": seq, "position": position, "memo": str(9 - n)})
             for n, (seq, position) in enumerate(order)]
    journal_files.publish(journal(spark, *lines[::-1]), root)
    (found,) = imported_lines(spark, root).values()
    assert [line.split(",")[3] for line in found] == [f"{n}.00" for n in range(len(order))]


def test_only_changes_are_restated(spark):
    imported = journal(spark, ("04.2026", "US", "60", {"account_id": "54"}), ("04.2026", "US", "40", {"account_id": "54"}),
                       ("04.2026", "US", "5", {"account_id": "742"}), ("04.2026", "CA", "7", {"account_id": "54"}))
    restated = journal(spark, ("04.2026", "US", "130", {"account_id": "54"}), ("04.2026", "US", "5", {"account_id": "742"}),
                       ("04.2026", "US", "0", {"account_id": "512", "dr": Decimal("9.00")}))
    entries = restatement_entries(imported, restated).collect()
    assert {(r.country, r.account_id, r.dr, r.cr) for r in entries} == {
        ("US", "54", Decimal("0.00"), Decimal("30.00")), ("US", "512", Decimal("9.00"), Decimal("0.00")),
        ("CA", "54", Decimal("7.00"), Decimal("0.00"))}
