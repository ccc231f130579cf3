-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
SELECT period, country, 'sales_tax' AS line_role, '474' AS account_id,
       abs(sum(tax_adjust))::DECIMAL(18,2) AS dr, 0::DECIMAL(18,2) AS cr,
       'Record Marketplace Payment - Marketplace ' || period || country AS memo
FROM reconcile_orders WHERE country = 'US' GROUP BY period, country
