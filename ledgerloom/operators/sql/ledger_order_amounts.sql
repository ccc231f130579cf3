-- requires: stage_ledger_payment_lines
SELECT period, order_id,
       coalesce(sum(amount) FILTER (WHERE type = 'Payment'), 0)::DECIMAL(18,2) AS payment,
       coalesce(sum(amount) FILTER (WHERE type = 'Customer Refund'), 0)::DECIMAL(18,2) AS refund
FROM stage_ledger_payment_lines
WHERE order_id IS NOT NULL AND type IN ('Payment', 'Customer Refund')
GROUP BY period, order_id
