-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
WITH c AS (
  SELECT customer_internal_id, count(*) AS red_orders, sum(delta)::DECIMAL(18,2) AS red_delta_sum,
         sum(abs(delta))::DECIMAL(18,2) AS red_abs_delta, count(DISTINCT (period, country)) AS runs
  FROM reconcile_orders WHERE band = 'red' GROUP BY customer_internal_id)
SELECT *, dense_rank() OVER (ORDER BY red_abs_delta DESC) AS rank FROM c
