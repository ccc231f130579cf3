"""The monthly close over every run.

``MonthlyClose`` wires the operators together. Each property is a DataFrame
built on first use and kept. Results that several outputs need, such as the
reconciliation, are written as Parquet when they are first used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import JE1, JE2, MONEY, PRINCIPAL, ReconConfig
from ledgerloom.operators import (
    customers,
    fees,
    followup,
    insights,
    journals,
    open_items,
    products,
    reconcile,
    returns,
    staging,
    tracing,
)
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import InputTables

RUN = ["period", "country"]


class MonthlyClose:
    """All outputs of a close for the runs found in the input tables."""

    def __init__(self, tables: InputTables, config: ReconConfig | None = None,
                 persist: bool = True, statement: tuple[DataFrame, DataFrame] | None = None,
                 store: Callable[[DataFrame, str], DataFrame | None] | None = None):
        """``statement``: staged lines and rejects to use instead of the settlement lines.
        ``store`` may keep a named result elsewhere and return it from there."""
        self.store = store
        self.tables = tables
        self.config = config or ReconConfig()
        self.persist = persist
        self.statement = statement

    def stage(self, df: DataFrame, name: str = "") -> DataFrame:
        """Write a shared intermediate result to the checkpoint folder as
        Parquet and continue from the written table.

        The work behind it runs once, its lineage is cut (a lost executor
        does not force a recomputation from the raw files), downstream plans
        stay small and their scans read only the columns they use.
        """
        if not self.persist:
            return df
        stored = self.store(df, name) if self.store and name else None
        if stored is not None:
            return stored
        path = new_run_dir(self.tables.spark, "close-stages")
        df.write.option("compression", "zstd").parquet(path)
        return self.tables.spark.read.parquet(path)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str,
                    config: ReconConfig | None = None) -> "MonthlyClose":
        return cls(InputTables(spark, folder), config)

    def with_settlement_lines(self, lines: DataFrame) -> "MonthlyClose":
        """The same close over other settlement lines. Both use one staged ledger."""
        tables = InputTables(self.tables.spark, self.tables.folder).override("settlement_lines", lines)
        other = MonthlyClose(tables, self.config, self.persist)
        other.staged_order_lines = self.staged_order_lines
        other.order_customers = self.order_customers
        other.staged_payments = self.staged_payments
        return other

    # ---- staging -----------------------------------------------------------
    @cached_property
    def _statement_stage(self) -> tuple[DataFrame, DataFrame]:
        return self.statement or staging.stage_settlement_lines(self.tables.settlement_lines)

    @cached_property
    def staged_statement(self) -> DataFrame:
        return self.stage(self._statement_stage[0], "staged_statement")

    @cached_property
    def statement_rejects(self) -> DataFrame:
        return self.stage(self._statement_stage[1], "statement_rejects")

    @cached_property
    def _order_line_stage(self) -> tuple[DataFrame, DataFrame]:
        return staging.stage_ledger_order_lines(self.tables.ledger_order_lines)

    @cached_property
    def staged_order_lines(self) -> DataFrame:
        return self.stage(self._order_line_stage[0], "staged_order_lines")

    @cached_property
    def order_line_rejects(self) -> DataFrame:
        return self.stage(self._order_line_stage[1], "order_line_rejects")

    @cached_property
    def _payment_stage(self) -> tuple[DataFrame, DataFrame]:
        return staging.stage_ledger_payment_lines(self.tables.ledger_payment_lines)

    @cached_property
    def staged_payments(self) -> DataFrame:
        return self.stage(self._payment_stage[0], "staged_payments")

    @cached_property
    def payment_rejects(self) -> DataFrame:
        return self.stage(self._payment_stage[1], "payment_rejects")

    @cached_property
    def run_directory(self) -> DataFrame:
        return self.stage(staging.run_directory(self.staged_statement,
                                                self.tables.run_countries))

    @cached_property
    def duplicate_deliveries(self) -> DataFrame:
        return staging.duplicate_deliveries(self.tables.settlement_lines)

    @cached_property
    def validate_dimension_keys(self) -> DataFrame:
        """Key values listed more than once in a lookup table."""
        t = self.tables
        checks = [(t.product_catalog, "sku", "product_catalog"),
                  (t.customer_codes, "customer_code", "customer_codes"),
                  (t.fee_accounts, "amount_description", "fee_accounts"),
                  (t.brand_routes, "brand", "brand_routes"),
                  (t.run_countries, "country", "run_countries")]
        parts = [df.filter(F.col(key).isNotNull()).groupBy(key).count()
                 .filter(F.col("count") > 1)
                 .select(F.lit(name).alias("table_name"),
                         F.col(key).cast("string").alias("key_value"),
                         F.col("count").alias("row_count"))
                 for df, key, name in checks]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---- customers ---------------------------------------------------------
    @cached_property
    def order_customer_names(self) -> DataFrame:
        return customers.order_customer_names(self.staged_order_lines,
                                              self.tables.tax_counterparties)

    @cached_property
    def order_customers(self) -> DataFrame:
        return self.stage(customers.order_customers(
            self.order_customer_names, self.tables.customer_codes))

    def with_customers(self, lines: DataFrame) -> DataFrame:
        return customers.attach_customers(lines, self.order_customers,
                                          self.tables.customer_codes)

    @cached_property
    def attach_customers(self) -> DataFrame:
        return self.with_customers(self.staged_statement).select(
            "source_file", "line_no", "period", "country", "order_id", "amount_type",
            "amount_description", "amount", "sku", "name", "customer_code",
            "customer_internal_id")

    @cached_property
    def missing_customer_ids(self) -> DataFrame:
        principal = self.staged_statement.filter(F.col("amount_description") == PRINCIPAL)
        return customers.missing_customer_ids(self.with_customers(principal))

    @cached_property
    def missing_id_summary(self) -> DataFrame:
        return customers.missing_id_summary(self.missing_customer_ids)

    @cached_property
    def tax_name_audit(self) -> DataFrame:
        return customers.tax_name_audit(self.staged_order_lines, self.tables.tax_counterparties)

    # ---- products ----------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return products.validated_catalog(self.tables.product_catalog)

    @cached_property
    def raw_skus(self) -> DataFrame:
        return products.distinct_raw_skus(self.staged_statement)

    @cached_property
    def strip_sku_affixes(self) -> DataFrame:
        return products.strip_sku_table(self.raw_skus)

    @cached_property
    def resolve_skus(self) -> DataFrame:
        return products.resolve_skus(self.raw_skus, self.catalog)

    @cached_property
    def sku_dimensions(self) -> DataFrame:
        return self.stage(products.sku_dimensions(self.resolve_skus, self.catalog))

    def with_products(self, lines: DataFrame) -> DataFrame:
        return products.attach_products(lines, self.sku_dimensions)

    @cached_property
    def attach_products(self) -> DataFrame:
        return self.with_products(self.staged_statement).select(
            "source_file", "line_no", "period", "country", "raw_sku", "resolved_sku",
            "cleaned", *products.PRODUCT_COLUMNS)

    @cached_property
    def brand_fees_with_dims(self) -> DataFrame:
        return products.with_sku_dimensions(
            products.brand_fee_lines_by_sku(self.staged_statement), self.sku_dimensions)

    @cached_property
    def brand_fee_summary(self) -> DataFrame:
        summary = products.brand_fee_summary(self.brand_fees_with_dims)
        return self.stage(summary, "brand_fee_summary") if self.store else summary

    @cached_property
    def unmatched_skus(self) -> DataFrame:
        return products.unmatched_skus_all_lines(self.staged_statement, self.sku_dimensions)

    @cached_property
    def sku_fee_rates(self) -> DataFrame:
        return products.sku_fee_rates(self.staged_statement, self.sku_dimensions)

    # ---- reconciliation ----------------------------------------------------
    @cached_property
    def order_component_pivot(self) -> DataFrame:
        return reconcile.order_component_pivot(
            self.staged_statement, self.order_customers,
            customers.missing_name_customer_id(self.tables.customer_codes))

    @cached_property
    def ledger_order_amounts(self) -> DataFrame:
        return reconcile.ledger_order_amounts(self.staged_payments)

    @cached_property
    def ledger_tax_amounts(self) -> DataFrame:
        return reconcile.ledger_tax_amounts(self.staged_order_lines)

    @cached_property
    def reconcile_orders(self) -> DataFrame:
        recon = reconcile.reconcile_orders(self.order_component_pivot, self.ledger_order_amounts,
                                           self.ledger_tax_amounts, self.config.tolerance)
        if self.config.rematch_red:
            recon = reconcile.rematch_red_orders(recon, self.config.tolerance)
        return self.stage(recon.select(*reconcile.RECON_COLUMNS), "reconcile_orders")

    @cached_property
    def rematch_red_orders(self) -> DataFrame:
        base = reconcile.reconcile_orders(self.order_component_pivot, self.ledger_order_amounts,
                                          self.ledger_tax_amounts, self.config.tolerance)
        return reconcile.rematch_red_orders(base, self.config.tolerance).select(
            *reconcile.ORDER, "sale", "credit", "delta", "band", "reason")

    @cached_property
    def red_delta_reasons(self) -> DataFrame:
        return reconcile.red_delta_reasons(self.reconcile_orders)

    @cached_property
    def pending_orders(self) -> DataFrame:
        return reconcile.pending_receipt_orders(self.staged_order_lines)

    @cached_property
    def report_reasons(self) -> DataFrame:
        return reconcile.report_reasons(self.red_delta_reasons, self.pending_orders)

    @cached_property
    def pending_receipts(self) -> DataFrame:
        return reconcile.pending_receipts(self.reconcile_orders, self.pending_orders)

    @cached_property
    def delta_totals(self) -> DataFrame:
        return reconcile.delta_totals(self.reconcile_orders)

    # ---- fees --------------------------------------------------------------
    @cached_property
    def fee_summary(self) -> DataFrame:
        return self.stage(fees.fee_summary(self.staged_statement), "fee_summary")

    @cached_property
    def amount_type_totals(self) -> DataFrame:
        return fees.amount_type_totals(self.fee_summary)

    @cached_property
    def statement_targets(self) -> DataFrame:
        return fees.statement_targets(self.amount_type_totals)

    @cached_property
    def unmapped_fees(self) -> DataFrame:
        return fees.unmapped_fees(self.staged_statement, self.tables.fee_accounts)

    @cached_property
    def clawback_breakdown(self) -> DataFrame:
        lines = fees.clawback_lines(self.staged_statement)
        enriched = products.clawback_dimensions(self.with_products(self.with_customers(lines)))
        return fees.clawback_breakdown(enriched)

    @cached_property
    def brand_fee_postings(self) -> DataFrame:
        return fees.brand_fee_postings(self.brand_fee_summary, self.tables.brand_routes,
                                       self.run_directory)

    @cached_property
    def clawback_postings(self) -> DataFrame:
        return fees.clawback_postings(self.clawback_breakdown, self.run_directory).select(
            "source_file", "line_no", "period", "country", "account_id", "dr", "cr", "name",
            "memo", "product", "brand", "technology", "line_role")

    @cached_property
    def corporate_fee_postings(self) -> DataFrame:
        return fees.corporate_fee_postings(self.fee_summary, self.tables.fee_accounts,
                                           self.run_directory)

    def fee_journal(self, extra: DataFrame | None = None) -> DataFrame:
        return journals.fee_journal(self.brand_fee_postings, self.clawback_postings,
                                    self.corporate_fee_postings, self.run_directory, extra)

    @cached_property
    def post_fee_journal(self) -> DataFrame:
        return self.stage(self.fee_journal())

    # ---- payment journal ---------------------------------------------------
    @cached_property
    def payment_lines(self) -> DataFrame:
        return journals.payment_lines(self.reconcile_orders, self.run_directory)

    @cached_property
    def levy_lines(self) -> DataFrame:
        return journals.levy_lines(self.delta_totals, self.run_directory)

    @cached_property
    def sales_tax_line(self) -> DataFrame:
        return journals.sales_tax_line(self.reconcile_orders, self.run_directory)

    def payment_journal(self, extra: DataFrame | None = None) -> DataFrame:
        return journals.payment_journal(self.payment_lines, self.levy_lines,
                                        self.sales_tax_line, self.run_directory, extra)

    @cached_property
    def post_payment_journal(self) -> DataFrame:
        return self.stage(self.payment_journal())

    @cached_property
    def journals(self) -> DataFrame:
        return self.post_payment_journal.unionByName(self.post_fee_journal)

    # ---- controls ----------------------------------------------------------
    @cached_property
    def journal_totals(self) -> DataFrame:
        return journals.journal_totals(self.journals)

    @cached_property
    def balance_check(self) -> DataFrame:
        return journals.balance_check(self.journal_totals)

    @cached_property
    def bank_amounts(self) -> DataFrame:
        return journals.bank_amounts(self.journals)

    @cached_property
    def payout_totals(self) -> DataFrame:
        return journals.payout_totals(self.staged_statement)

    @cached_property
    def sum_check(self) -> DataFrame:
        return self.stage(journals.sum_check(self.bank_amounts, self.statement_targets,
                                             self.payout_totals), "sum_check")

    @cached_property
    def corrected_journals(self) -> DataFrame:
        """Both journals after the optional sum-check correction: the levy is
        added to the journal that misses its target and that journal's plug
        is rebuilt; the other journal is unchanged."""
        fix = journals.correction_lines(self.sum_check)
        je1 = self.payment_journal(fix.filter(F.col("journal") == JE1).drop("journal"))
        je2 = self.fee_journal(fix.filter(F.col("journal") == JE2).drop("journal"))
        return self.stage(je1.unionByName(je2))

    @cached_property
    def correct_sum_check(self) -> DataFrame:
        fix = journals.correction_lines(self.sum_check)
        rechecked = journals.sum_check(journals.bank_amounts(self.corrected_journals),
                                       self.statement_targets, self.payout_totals)
        return (self.sum_check.select(*RUN, "overall_difference")
                .join(fix.select(*RUN, F.col("journal").alias("corrected_journal")), RUN, "left")
                .join(rechecked.select(*RUN, F.col("overall_difference")
                                       .alias("new_overall_difference")), RUN, "left")
                .select(*RUN, "corrected_journal",
                        F.col("overall_difference").cast(MONEY).alias("correction"),
                        "new_overall_difference"))

    @cached_property
    def export_journals(self) -> DataFrame:
        """Both journals as they are to be imported: with the sum-check
        correction if the configuration asks for it."""
        final, balance = self.journals, self.balance_check
        if self.config.correct_sum_check:
            final = self.corrected_journals
            balance = journals.balance_check(journals.journal_totals(final))
        status = balance.select(*RUN, "journal", "status")
        return final.join(status, RUN + ["journal"], "left").select(
            *RUN, "journal", "status", "external_id", "account_id", "dr", "cr", "name", "memo",
            "department", "product", "brand", "technology", "channel", "region",
            "line_role", "order_id", "line_seq", "position")

    # ---- returns -----------------------------------------------------------
    @cached_property
    def rma_candidates(self) -> DataFrame:
        return self.stage(returns.rma_candidates(self.reconcile_orders, self.staged_order_lines))

    @cached_property
    def manual_rma_entries(self) -> DataFrame:
        return returns.manual_rma_entries(self.rma_candidates, self.reconcile_orders)

    @cached_property
    def rma_upload(self) -> DataFrame:
        return returns.rma_upload(self.rma_candidates)

    # ---- monitoring --------------------------------------------------------
    @cached_property
    def stage_row_counts(self) -> DataFrame:
        raw = staging.with_run(self.tables.settlement_lines)
        counts = [
            raw.groupBy(*RUN).count().withColumn("stage", F.lit("raw")),
            self.staged_statement.groupBy(*RUN).count().withColumn("stage", F.lit("staged")),
            self.statement_rejects.groupBy(*RUN).count().withColumn("stage", F.lit("rejected")),
            self.attach_customers.groupBy(*RUN).count().withColumn("stage", F.lit("enriched")),
            self.reconcile_orders.groupBy(*RUN).count().withColumn("stage", F.lit("recon_orders")),
            self.post_payment_journal.groupBy(*RUN).count().withColumn("stage", F.lit("je1_lines")),
            self.post_fee_journal.groupBy(*RUN).count().withColumn("stage", F.lit("je2_lines")),
        ]
        stages = ["raw", "staged", "rejected", "enriched", "recon_orders", "je1_lines",
                  "je2_lines"]
        grid = (raw.select(*RUN).distinct()
                .select(*RUN, F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage")))
        allc = counts[0]
        for c in counts[1:]:
            allc = allc.unionByName(c)
        return (grid.join(allc, RUN + ["stage"], "left")
                .select(*RUN, "stage",
                        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("row_count")))

    @cached_property
    def band_trend_by_country(self) -> DataFrame:
        return insights.band_trend_by_country(self.reconcile_orders)

    @cached_property
    def customer_red_exposure(self) -> DataFrame:
        return insights.customer_red_exposure(self.reconcile_orders)

    @cached_property
    def duplicate_ledger_payments(self) -> DataFrame:
        return insights.duplicate_ledger_payments(self.staged_payments)

    @cached_property
    def ledger_only_orders(self) -> DataFrame:
        return insights.ledger_only_orders(self.staged_order_lines, self.staged_statement)

    @cached_property
    def settlement_payout_gap(self) -> DataFrame:
        return insights.settlement_payout_gap(self.staged_statement, self.statement_rejects)

    @cached_property
    def late_postings(self) -> DataFrame:
        return insights.late_postings(self.staged_statement)

    @cached_property
    def cross_period_refunds(self) -> DataFrame:
        return insights.cross_period_refunds(self.staged_statement)

    @cached_property
    def approx_distinct_orders_per_run(self) -> DataFrame:
        return insights.approx_distinct_orders_per_run(self.staged_statement)

    @cached_property
    def approx_delta_quantiles(self) -> DataFrame:
        return insights.approx_delta_quantiles(self.reconcile_orders)

    @cached_property
    def approx_heavy_skus(self) -> DataFrame:
        return insights.approx_heavy_skus(self.staged_statement)

    @cached_property
    def fee_anomaly_detection(self) -> DataFrame:
        return followup.fee_anomalies(self.fee_summary, self.tables.fee_accounts)

    @cached_property
    def carry_forward_open_orders(self) -> DataFrame:
        return followup.carry_forward_open_orders(self.staged_statement, self.staged_payments,
                                                  self.staged_order_lines, self.config.tolerance)

    @cached_property
    def match_refunds_by_customer(self) -> DataFrame:
        refund_lines = self.staged_statement.filter(F.col("transaction_type") == "Refund")
        settled = followup.refunds_not_booked(
            followup.statement_refunds(self.with_customers(refund_lines)), self.staged_payments)
        ledger = followup.refunds_without_order(self.staged_payments, self.tables.customer_codes)
        return followup.match_refunds_by_customer(ledger, settled)

    @cached_property
    def apply_overpayments(self) -> DataFrame:
        return open_items.apply_overpayments(self.reconcile_orders, self.stage)

    @cached_property
    def match_lump_payments(self) -> DataFrame:
        return open_items.match_lump_payments(self.reconcile_orders)

    @cached_property
    def locate_red_differences(self) -> DataFrame:
        principal = self.staged_statement.filter(F.col("amount_description") == PRINCIPAL)
        return tracing.locate_red_differences(self.reconcile_orders, self.with_products(principal))

    @cached_property
    def trace_statement_lines(self) -> DataFrame:
        return tracing.trace_statement_lines(self.with_products(self.with_customers(self.staged_statement)),
                                             self.tables.brand_routes, self.tables.fee_accounts)
