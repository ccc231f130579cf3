"""Rows of raw report files.

Each input row is one file: ``source_file``, its path, and ``content``, its bytes
in ISO-8859-15. ``spark.read.format("binaryFile")`` gives such rows for a folder.
Lines end in LF or CRLF. Columns are found by the titles in the file's header, as
their number and order differ between files. ``line_no`` is the line's number in
its file, from 1. Text stays as it is; empty and absent fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What ISO-8859-15 has in place of characters of ISO-8859-1.
LATIN_1, LATIN_9 = "\xa4\xa6\xa8\xb4\xb8\xbc\xbd\xbe", "€ŠšŽžŒœŸ"

STATEMENT_COLUMNS = ("settlement_id", "total_amount", "currency", "transaction_type", "order_id", "amount_type",
                     "amount_description", "amount", "posted_date", "sku")
PAYMENT_TITLES = {"name": "Name", "memo": "Memo", "type": "Type", "amount": "Amount (Foreign Currency)",
                  "account_internal_id": "Account (Line): Internal ID", "date": "Date"}


def lines_of(content: Column) -> Column:
    """The lines of a file as an array. A final line end starts no further line."""
    text = F.translate(F.decode(content, "ISO-8859-1"), LATIN_1, LATIN_9)
    lines = F.split(text, "\r?\n")
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)


def fields_of(line: Column, separator: str) -> Column:
    """The fields of a line. A quoted field may hold separators, and two quotes in
    it stand for one; quotes inside other fields are plain text."""
    # With a separator before each field, no match is empty.
    pattern = rf'{separator}("[^"]*+(?:""[^"]*+)*+"(?={separator}|\z)|[^{separator}]*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), F.lit(1))
    return F.transform(fields, lambda field: F.when(
        field.startswith('"'), F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')),
    ).otherwise(field))


def _field(title: str) -> Column:
    """The field below a title of the header; null if either is missing or it is empty."""
    return F.nullif(F.get("fields", F.array_position("header", title).cast("int") - 1), F.lit(""))


def scan_settlement_files(files: DataFrame) -> DataFrame:
    """Lines of tab-separated settlement reports as rows of ``settlement_lines``.

    The first line names the columns. Empty lines give no row; headers repeated
    further down do.
    """
    lines = (files.select("source_file", lines_of(F.col("content")).alias("lines"))
             .select("source_file", fields_of(F.get("lines", F.lit(0)), "\t").alias("header"),
                     F.posexplode("lines").alias("position", "line"))
             .filter("position > 0 AND line <> ''")
             .withColumn("fields", fields_of(F.col("line"), "\t")))
    return lines.select(*(_field(c.replace("_", "-")).alias(c) for c in STATEMENT_COLUMNS), "source_file",
                        (F.col("position") + 1).cast("long").alias("line_no"))


def scan_payment_report_files(files: DataFrame) -> DataFrame:
    """Lines of the ledger's payment reports (CSV) as rows of ``ledger_payment_lines``.

    The header is the first line with the fields 'Name' and 'Type'. It gives a row,
    and so does each line before it, with its first field as the name. A file
    without a header has only such lines.
    """
    def is_header(line: Column) -> Column:
        fields = fields_of(line, ",")
        return (line.contains("Name") & line.contains("Type")
                & F.array_contains(fields, "Name") & F.array_contains(fields, "Type"))

    lines = (files.select("source_file", lines_of(F.col("content")).alias("lines"))
             .withColumn("header_line", F.get(F.filter("lines", is_header), F.lit(0)))
             .select("source_file", fields_of(F.col("header_line"), ",").alias("header"),
                     F.array_position("lines", F.col("header_line")).alias("header_no"),
                     F.posexplode("lines").alias("position", "line"))
             .withColumn("fields", fields_of(F.col("line"), ",")))
    in_body = F.col("position") + 1 >= F.col("header_no")
    first = F.nullif(F.get("fields", F.lit(0)), F.lit(""))
    columns = {c: F.when(in_body, _field(title)) for c, title in PAYMENT_TITLES.items()}
    columns["name"] = F.when(in_body, _field(PAYMENT_TITLES["name"])).otherwise(first)
    return lines.select("source_file", (F.col("position") + 1).cast("long").alias("line_no"),
                        *(column.alias(c) for c, column in columns.items()))
