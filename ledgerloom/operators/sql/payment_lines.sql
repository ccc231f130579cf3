-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
WITH o AS (
  SELECT *, 'Record Marketplace Payment - Marketplace ' || period || country AS base,
         (delta = 0 AND sale + credit = 0) AS both_lines
  FROM reconcile_orders)
SELECT period, country, order_id, 'sale' AS line_role, '241' AS account_id, 0::DECIMAL(18,2) AS dr,
       abs(sale)::DECIMAL(18,2) AS cr, customer_internal_id AS name,
       base || CASE WHEN band = 'red' THEN ' - ' ELSE ' ' END || order_id AS memo
FROM o WHERE sale <> 0 OR both_lines
UNION ALL
SELECT period, country, order_id, 'refund', '117', abs(credit)::DECIMAL(18,2), 0::DECIMAL(18,2),
       customer_internal_id, base || CASE WHEN band = 'red' THEN ' - ' ELSE ' ' END || order_id
FROM o WHERE credit <> 0 OR both_lines
