-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, rma_candidates
SELECT DISTINCT period, country, txn_internal_id, 'T' AS fba_refund
FROM rma_candidates WHERE line_count = 1
