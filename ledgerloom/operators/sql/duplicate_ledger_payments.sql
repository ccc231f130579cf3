-- requires: stage_ledger_payment_lines
SELECT period, order_id, count(*) AS payment_lines, coalesce(sum(amount), 0)::DECIMAL(18,2) AS payment_total,
       count(DISTINCT amount) AS distinct_amounts
FROM stage_ledger_payment_lines WHERE type = 'Payment' AND order_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
