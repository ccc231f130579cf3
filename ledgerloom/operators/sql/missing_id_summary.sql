-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers, missing_customer_ids
SELECT period, country, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_at_risk,
       count(DISTINCT order_id) AS distinct_orders
FROM missing_customer_ids GROUP BY period, country
