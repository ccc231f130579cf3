-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, rma_candidates
WITH f AS (
  SELECT period, country, order_id,
         arg_min(txn_internal_id, (txn_internal_id, source_file, line_no)) AS txn_internal_id,
         arg_min(item, (txn_internal_id, source_file, line_no)) AS item,
         arg_min(line_count, (txn_internal_id, source_file, line_no)) AS line_count
  FROM rma_candidates GROUP BY ALL)
SELECT f.*, r.grand_total, r.sale, r.credit, r.delta
FROM f LEFT JOIN reconcile_orders r USING (period, country, order_id)
