"""Every job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated lookup keys). Where a lookup key repeats, jobs that join on it must
fail instead of multiplying amounts.
"""

import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from ledgerloom.operators.reference_sql import available, reference_sql
from ledgerloom.plans import jobs, journal_files
from ledgerloom.sources.tables import TABLE_COLUMNS

# Jobs that join the catalog or the customer codes; the odd tables repeat keys
# of both, so these jobs must stop there.
NEEDS_UNIQUE_KEYS = {
    "resolve_skus", "attach_products", "unmatched_skus", "brand_fee_summary",
    "brand_fee_postings", "clawback_breakdown", "clawback_postings", "post_fee_journal",
    "sku_fee_rates", "attach_customers", "missing_customer_ids", "missing_id_summary",
    "order_component_pivot", "reconcile_orders", "red_delta_reasons", "report_reasons",
    "rematch_red_orders", "delta_totals", "payment_lines", "levy_lines", "sales_tax_line",
    "post_payment_journal", "journal_totals", "balance_check", "bank_amounts", "sum_check",
    "correct_sum_check", "publish_corrected_journals", "rma_candidates", "manual_rma_entries", "rma_upload",
    "pending_receipts", "stage_row_counts", "band_trend_by_country", "customer_red_exposure",
    "stream_order_recon", "apply_overpayments", "locate_red_differences", "trace_statement_lines",
}
SLOW_STREAMS = {"stream_stage_settlement_lines", "stream_settlement_payouts",
                "stream_order_recon", "stream_unpaid_orders"}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return v.date()  # pandas has no dates of its own
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(pdf, cols):
    return sorted((tuple(_norm(x) for x in r)
                   for r in pdf[cols].itertuples(index=False, name=None)), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLE_COLUMNS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


JOBS = vars(journal_files) | vars(jobs)
NAMES = [n for n in available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_smallest_scale(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    got = JOBS[name](spark, folder)
    cols = got.columns
    want = _duck(folder).execute(reference_sql(name)).df()
    assert _rows(got.toPandas(), cols) == _rows(want, cols)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW_STREAMS])
def test_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if name in NEEDS_UNIQUE_KEYS:
        with pytest.raises(Exception, match="duplicate"):
            JOBS[name](spark, folder).collect()
        return
    got = JOBS[name](spark, folder)
    cols = got.columns
    want = _duck(folder).execute(reference_sql(name)).df()
    assert _rows(got.toPandas(), cols) == _rows(want, cols)
