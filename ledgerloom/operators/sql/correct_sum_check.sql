-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory, post_payment_journal, post_fee_journal, journals, bank_amounts, amount_type_totals, statement_targets, payout_totals, sum_check
WITH fix AS (
  SELECT period, country, overall_difference AS d,
         CASE WHEN overall_difference = 0 THEN NULL WHEN diff_je1 <> 0 THEN 'JE1' ELSE 'JE2' END AS tgt
  FROM sum_check
), body AS (
  SELECT j.period, j.country, j.journal, j.dr, j.cr FROM journals j WHERE j.line_role <> 'plug'
  UNION ALL
  SELECT period, country, tgt, CASE WHEN d < 0 THEN 0 ELSE d END, CASE WHEN d < 0 THEN abs(d) ELSE 0 END
  FROM fix WHERE tgt IS NOT NULL
), sums AS (
  SELECT r.period, r.country, jn.journal,
         coalesce(sum(b.cr), 0) - coalesce(sum(b.dr), 0) AS x
  FROM run_directory r CROSS JOIN (VALUES ('JE1'), ('JE2')) jn(journal)
  LEFT JOIN body b ON b.period = r.period AND b.country = r.country AND b.journal = jn.journal
  GROUP BY ALL
), banks AS (
  SELECT period, country,
         sum(CASE WHEN journal = 'JE1' THEN abs(x) END) AS b1,
         sum(CASE WHEN journal = 'JE2' THEN CASE WHEN x < 0 THEN -abs(x) ELSE abs(x) END END) AS b2
  FROM sums GROUP BY ALL
)
SELECT f.period, f.country, f.tgt AS corrected_journal, f.d::DECIMAL(18,2) AS correction,
       (coalesce(b.b1, 0) + coalesce(b.b2, 0) - t.overall)::DECIMAL(18,2) AS new_overall_difference
FROM fix f JOIN statement_targets t USING (period, country) LEFT JOIN banks b USING (period, country)
