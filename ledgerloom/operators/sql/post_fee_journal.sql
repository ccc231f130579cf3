-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory
WITH body AS (
  SELECT period, country, line_role, account_id, dr, cr, NULL AS name, memo, NULL AS product, brand, NULL AS technology FROM brand_fee_postings
  UNION ALL
  SELECT period, country, CASE WHEN starts_with(memo, 'COMPENSATED_CLAWBACK') THEN 'clawback' ELSE 'reimbursement' END,
         account_id, dr, cr, name, memo, product, brand, technology FROM clawback_postings
  UNION ALL
  SELECT period, country, 'corporate_fee', account_id, dr, cr, NULL, memo, NULL, NULL, NULL FROM corporate_fee_postings
), plug AS (
  SELECT r.period, r.country, coalesce(sum(b.cr), 0) - coalesce(sum(b.dr), 0) AS x
  FROM run_directory r LEFT JOIN body b USING (period, country) GROUP BY r.period, r.country
), lines AS (
  SELECT * FROM body
  UNION ALL
  SELECT period, country, 'plug', '742',
         CASE WHEN x < 0 THEN 0 ELSE abs(x) END::DECIMAL(18,2),
         CASE WHEN x < 0 THEN abs(x) ELSE 0 END::DECIMAL(18,2),
         NULL, 'Bank Deposit - Marketplace ' || period || country, NULL, NULL, NULL FROM plug
)
SELECT l.period, l.country, l.line_role, r.period_label || '\JE2' AS external_id, l.account_id,
       l.dr::DECIMAL(18,2) AS dr, l.cr::DECIMAL(18,2) AS cr, l.name, l.memo, '12' AS department,
       coalesce(l.product, 'Corporate') AS product, coalesce(l.brand, 'Corporate') AS brand,
       coalesce(l.technology, 'Corporate') AS technology, 'B2C : Mainstream Marketplace' AS channel,
       r.region_label AS region
FROM lines l JOIN run_directory r USING (period, country)
