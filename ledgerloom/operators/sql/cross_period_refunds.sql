-- requires: stage_settlement_lines
WITH r AS (
  SELECT period, country, order_id, bool_or(transaction_type = 'Refund') AS has_refund,
         bool_or(transaction_type = 'Order') AS has_order,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Refund'), 0)::DECIMAL(18,2) AS refund_amount
  FROM stage_settlement_lines WHERE order_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
o AS (SELECT country, order_id, period AS sale_period,
             CAST(substr(period, 4, 4) AS INT) * 12 + CAST(substr(period, 1, 2) AS INT) AS ord
      FROM r WHERE has_order)
SELECT r.period, r.country, r.order_id, r.refund_amount,
       (SELECT arg_max(o.sale_period, o.ord) FROM o WHERE o.country = r.country AND o.order_id = r.order_id
          AND o.ord < CAST(substr(r.period, 4, 4) AS INT) * 12 + CAST(substr(r.period, 1, 2) AS INT)) AS sale_period
FROM r WHERE has_refund AND NOT has_order
