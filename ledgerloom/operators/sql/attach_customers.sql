-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names
WITH named AS (
  SELECT s.*, coalesce(n.name, 'CUSTOMER_NAME_MISSING') AS cust_name
  FROM stage_settlement_lines s
  LEFT JOIN order_customer_names n ON n.period = s.period AND n.order_id = s.order_id
)
SELECT source_file, line_no, period, country, order_id, amount_type, amount_description,
       amount, sku, cust_name AS name, split_part(cust_name, ' ', 1) AS customer_code,
       c.customer_internal_id
FROM named LEFT JOIN customer_codes c ON c.customer_code = split_part(cust_name, ' ', 1)
