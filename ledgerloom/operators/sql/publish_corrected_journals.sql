-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory, post_payment_journal, post_fee_journal, journals, bank_amounts, amount_type_totals, statement_targets, payout_totals, sum_check
WITH fix AS (
  SELECT period, country, CASE WHEN diff_je1 <> 0 THEN 'JE1' ELSE 'JE2' END AS journal, overall_difference AS d
  FROM sum_check WHERE overall_difference <> 0
), body AS (
  SELECT period, country, journal, account_id, dr, cr, name, memo, product, brand, technology
  FROM journals WHERE line_role <> 'plug'
  UNION ALL
  SELECT period, country, journal, '599', greatest(d, 0), greatest(-d, 0), NULL, 'Recon Sum-Check Levy',
         'Corporate', 'Corporate', 'Corporate' FROM fix
), gaps AS (
  SELECT period, country, journal, sum(cr) - sum(dr) AS x FROM body GROUP BY ALL
), plugs AS (
  SELECT p.*, coalesce(g.x, 0) AS x FROM journals p LEFT JOIN gaps g USING (period, country, journal)
  WHERE p.line_role = 'plug'
), lines AS (
  SELECT * FROM body
  UNION ALL
  SELECT period, country, journal, account_id, CASE WHEN journal = 'JE2' AND x < 0 THEN 0 ELSE abs(x) END,
         CASE WHEN journal = 'JE2' AND x < 0 THEN -x ELSE 0 END, name, memo, product, brand, technology FROM plugs
), totals AS (
  SELECT period, country, journal, CASE WHEN abs(sum(dr) - sum(cr)) < 0.01 THEN 'BALANCED' ELSE 'UNBALANCED' END AS status
  FROM lines GROUP BY ALL
)
SELECT l.period, l.country, l.journal, t.status, p.external_id, l.account_id, l.dr::DECIMAL(18,2) AS dr,
       l.cr::DECIMAL(18,2) AS cr, l.name, l.memo, p.department, l.product, l.brand, l.technology, p.channel, p.region
FROM lines l JOIN totals t USING (period, country, journal) JOIN plugs p USING (period, country, journal)
