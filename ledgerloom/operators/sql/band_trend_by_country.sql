-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
SELECT country, period, count(*) FILTER (WHERE band = 'matched') AS matched_orders,
       count(*) FILTER (WHERE band = 'white') AS white_orders,
       count(*) FILTER (WHERE band = 'red') AS red_orders,
       coalesce(sum(abs(delta)) FILTER (WHERE band = 'red'), 0)::DECIMAL(18,2) AS red_abs_delta,
       (count(*) FILTER (WHERE band = 'red'))::DOUBLE / count(*) AS red_share
FROM reconcile_orders GROUP BY ALL
