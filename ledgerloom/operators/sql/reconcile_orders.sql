-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base
WITH b AS (
  SELECT *, CASE WHEN delta = 0 THEN 'matched' WHEN abs(delta) <= 20 THEN 'white' ELSE 'red' END AS band
  FROM recon_base
)
SELECT period, country, order_id, name, customer_code, customer_internal_id, principal,
       grand_total, sale, credit, tax_adjust, mf_tax, delta, band,
       CASE WHEN band <> 'red' THEN NULL
            WHEN grand_total >= 0 AND delta = grand_total AND (sale = 0 OR credit = 0) THEN 'Missing Payment'
            WHEN abs(delta) < abs(grand_total) THEN 'Base Price Delta'
            WHEN credit <> 0 AND sale > abs(credit) THEN 'Refund less than total amount'
            WHEN abs(delta) = 2 * abs(grand_total) OR grand_total = 0 OR principal = 0
                 OR (grand_total < 0 AND credit = 0) THEN 'Missing Refund'
            WHEN grand_total < 0 AND principal = grand_total AND sale = abs(credit)
                 THEN 'Purchase in previous period''s Marketplace Statement'
            ELSE 'Unknown Error: Check Delta' END AS reason
FROM b
