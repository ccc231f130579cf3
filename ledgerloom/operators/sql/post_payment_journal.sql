-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, run_directory
WITH body AS (
  SELECT period, country, order_id, line_role, account_id, dr, cr, name, memo FROM payment_lines
  UNION ALL SELECT period, country, NULL, line_role, account_id, dr, cr, NULL, memo FROM levy_lines
  UNION ALL SELECT period, country, NULL, line_role, account_id, dr, cr, NULL, memo FROM sales_tax_line
), plug AS (
  SELECT r.period, r.country, abs(coalesce(sum(b.cr), 0) - coalesce(sum(b.dr), 0)) AS amount
  FROM run_directory r LEFT JOIN body b USING (period, country) GROUP BY r.period, r.country
), lines AS (
  SELECT * FROM body
  UNION ALL
  SELECT period, country, NULL, 'plug', '742', amount::DECIMAL(18,2), 0::DECIMAL(18,2), NULL,
         'Record Marketplace Payment - Marketplace ' || period || country FROM plug
)
SELECT l.period, l.country, l.order_id, l.line_role, r.period_label AS external_id, l.account_id,
       l.dr::DECIMAL(18,2) AS dr, l.cr::DECIMAL(18,2) AS cr, l.name, l.memo, '12' AS department,
       'Corporate' AS product, 'Corporate' AS brand, 'Corporate' AS technology,
       'B2C : Mainstream Marketplace' AS channel, r.region_label AS region
FROM lines l JOIN run_directory r USING (period, country)
