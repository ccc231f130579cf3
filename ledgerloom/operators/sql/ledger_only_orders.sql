-- requires: stage_settlement_lines, stage_ledger_order_lines
SELECT l.period, l.order_id, count(*) AS lines, coalesce(sum(l.amount), 0)::DECIMAL(18,2) AS sales_order_amount
FROM stage_ledger_order_lines l
WHERE l.type = 'Sales Order' AND l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_settlement_lines s WHERE s.period = l.period AND s.order_id = l.order_id)
GROUP BY ALL
