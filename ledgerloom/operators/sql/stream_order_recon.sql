-- requires: stage_settlement_parsed, stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
SELECT period, country, order_id, grand_total, sale, credit, tax_adjust, delta, band, reason
FROM reconcile_orders
