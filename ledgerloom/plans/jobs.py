"""One entry point per published output.

Each job takes a SparkSession and the folder holding the input tables and
returns the output as a DataFrame; nothing is collected. Building a job may
already write the intermediate tables that it needs more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.config import ReconConfig
from ledgerloom.operators.customers import missing_name_customer_id
from ledgerloom.plans.close import MonthlyClose
from ledgerloom.session import new_run_dir
from ledgerloom.sources import report_files
from ledgerloom.sources.partitioned import read_partitioned
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming import settlements, unpaid


def _close(spark: SparkSession, tables_dir: str, **switches) -> MonthlyClose:
    return MonthlyClose.from_folder(spark, tables_dir, ReconConfig(**switches))


def _single_pass(spark: SparkSession, tables_dir: str) -> MonthlyClose:
    """A close for jobs that use every staged table once: it stores none of them."""
    return MonthlyClose(InputTables(spark, tables_dir), persist=False)


def scan_settlement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_files.scan_settlement_files(spark.read.parquet(os.path.join(tables_dir, "settlement_files.parquet")))


def scan_payment_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_files.scan_payment_report_files(spark.read.parquet(os.path.join(tables_dir, "payment_files.parquet")))


def stage_settlement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir)._statement_stage[0]


def stage_ledger_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir)._order_line_stage[0]


def stage_ledger_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir)._payment_stage[0]


def run_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).run_directory


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).duplicate_deliveries


def validate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).validate_dimension_keys


def strip_sku_affixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).strip_sku_affixes


def resolve_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).resolve_skus


def order_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).order_customer_names


def attach_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).attach_customers


def attach_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).attach_products


def missing_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).missing_customer_ids


def missing_id_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).missing_id_summary


def tax_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).tax_name_audit


def unmatched_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).unmatched_skus


def unmapped_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).unmapped_fees


def fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).fee_summary


def amount_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).amount_type_totals


def statement_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).statement_targets


def brand_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).brand_fee_summary


def clawback_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).clawback_breakdown


def brand_fee_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).brand_fee_postings


def clawback_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).clawback_postings.drop("line_role")


def corporate_fee_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).corporate_fee_postings


def post_fee_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).post_fee_journal.drop("journal", "order_id", "line_seq", "position")


def order_component_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).order_component_pivot


def ledger_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).ledger_order_amounts


def ledger_tax_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).ledger_tax_amounts


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).reconcile_orders


def red_delta_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).red_delta_reasons


def report_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).report_reasons


def rematch_red_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).rematch_red_orders


def delta_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).delta_totals


def payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).payment_lines


def levy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).levy_lines


def sales_tax_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).sales_tax_line


def post_payment_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).post_payment_journal.drop("journal", "line_seq", "position")


def journal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).journal_totals


def balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).balance_check


def bank_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).bank_amounts


def payout_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).payout_totals


def sum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).sum_check


def correct_sum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir, correct_sum_check=True).correct_sum_check


def export_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).export_journals.drop("line_role", "order_id", "line_seq", "position")


def rma_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).rma_candidates


def manual_rma_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).manual_rma_entries


def rma_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).rma_upload


def pending_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).pending_receipts


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).stage_row_counts


def band_trend_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).band_trend_by_country


def customer_red_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).customer_red_exposure


def duplicate_ledger_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).duplicate_ledger_payments


def ledger_only_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).ledger_only_orders


def settlement_payout_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).settlement_payout_gap


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).late_postings


def cross_period_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).cross_period_refunds


def sku_fee_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).sku_fee_rates


def approx_distinct_orders_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).approx_distinct_orders_per_run


def approx_delta_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).approx_delta_quantiles


def approx_heavy_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_pass(spark, tables_dir).approx_heavy_skus


def fee_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).fee_anomaly_detection


def carry_forward_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).carry_forward_open_orders


def match_refunds_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _close(spark, tables_dir).match_refunds_by_customer


def _settlement_source(tables_dir: str) -> str:
    return os.path.join(tables_dir, "settlement_lines.parquet")


def stream_stage_settlement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the settlement lines through the streaming job; returns the staged lines."""
    return settlements.stage_stream(spark, _settlement_source(tables_dir), new_run_dir(spark, "stream-stage"))[0]


def stream_settlement_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.settlement_payouts_stream(spark, _settlement_source(tables_dir),
                                                 new_run_dir(spark, "stream-payouts"))


def stream_order_recon(spark: SparkSession, tables_dir: str) -> DataFrame:
    close = _close(spark, tables_dir)
    return settlements.order_recon_stream(
        spark, _settlement_source(tables_dir), new_run_dir(spark, "stream-recon"),
        close.order_customers, missing_name_customer_id(close.tables.customer_codes),
        close.stage(close.ledger_order_amounts), close.stage(close.ledger_tax_amounts), close.config)


def stream_unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that the ledger shows no payment for within 14 days of their sale."""
    return unpaid.unpaid_orders_stream(spark, _settlement_source(tables_dir),
                                       os.path.join(tables_dir, "ledger_payment_lines.parquet"),
                                       new_run_dir(spark, "stream-unpaid"))


def apply_overpayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers paid too much, applied to their oldest open orders."""
    return _close(spark, tables_dir).apply_overpayments


def match_lump_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders that each customer's lump payment of a run covers."""
    return _close(spark, tables_dir).match_lump_payments


def locate_red_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The countries, brands and SKUs in which red differences concentrate."""
    return _close(spark, tables_dir).locate_red_differences


def trace_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write, per run, where each statement line is posted or why it isn't."""
    trail = _close(spark, tables_dir).trace_statement_lines
    path = new_run_dir(spark, "line-trail")
    trail.hint("rebalance", "period", "country").write.partitionBy("period", "country").parquet(path)
    return read_partitioned(spark, path, trail.schema).select(*trail.columns)
