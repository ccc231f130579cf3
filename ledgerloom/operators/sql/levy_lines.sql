-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals
SELECT d.period, d.country, d.band || '_levy' AS line_role, c.levy_account_id AS account_id,
       CASE WHEN round(d.delta_sum, 2) < 0 THEN abs(round(d.delta_sum, 2)) ELSE 0 END::DECIMAL(18,2) AS dr,
       CASE WHEN round(d.delta_sum, 2) < 0 THEN 0 ELSE round(d.delta_sum, 2) END::DECIMAL(18,2) AS cr,
       CASE WHEN d.band = 'white' THEN 'White Delta Levy' ELSE 'Red Delta Levy' END AS memo
FROM delta_totals d JOIN run_countries c USING (country)
