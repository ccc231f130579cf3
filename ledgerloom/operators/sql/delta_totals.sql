-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
SELECT period, country, band, sum(delta)::DECIMAL(18,2) AS delta_sum, count(*) AS order_count
FROM reconcile_orders WHERE band IN ('white', 'red') GROUP BY ALL
