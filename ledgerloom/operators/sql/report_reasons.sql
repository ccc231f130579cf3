-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
WITH red AS (SELECT * FROM reconcile_orders WHERE band = 'red'),
runs AS (SELECT period, country, bool_or(reason = 'Missing Refund') AS has_mr FROM red GROUP BY ALL),
pending AS (SELECT DISTINCT period, order_id FROM stage_ledger_order_lines
            WHERE type = 'Credit Memo' AND starts_with(item, 'PRD') AND order_id IS NOT NULL)
SELECT r.period, r.country, r.order_id, r.reason,
  CASE WHEN u.has_mr THEN
         CASE WHEN r.reason = 'Missing Refund' AND p.order_id IS NOT NULL
              THEN 'RMA Missing Refund / Pending Receipt' ELSE r.reason END
       WHEN abs(r.delta) = 2 * abs(r.grand_total) OR r.grand_total = 0 THEN 'Missing RMA'
       WHEN r.grand_total >= 0 AND r.delta = r.grand_total AND (r.sale = 0 OR r.credit = 0) THEN 'Missing Payment'
       WHEN abs(r.delta) < abs(r.grand_total) THEN 'Base Price Delta'
       ELSE 'Unknown Error: Check Delta' END AS report_reason
FROM red r JOIN runs u USING (period, country)
LEFT JOIN pending p ON p.period = r.period AND p.order_id = r.order_id
