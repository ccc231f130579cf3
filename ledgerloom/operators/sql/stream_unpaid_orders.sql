-- requires: stage_settlement_lines, stage_ledger_payment_lines
-- Orders without a payment within 14 days of their sale, as of the latest date on any line.
WITH lines AS (
  SELECT *, CASE WHEN regexp_matches(posted_date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(posted_date, '%Y-%m-%d')
                 WHEN regexp_matches(posted_date, '^\d{2}\.\d{2}\.\d{4}$') THEN try_strptime(posted_date, '%d.%m.%Y') END::DATE AS day
  FROM stage_settlement_lines
), booked AS (
  SELECT *, CASE WHEN regexp_matches(date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(date, '%m/%d/%Y') END::DATE AS day
  FROM stage_ledger_payment_lines
), today AS (
  SELECT max(day) AS today FROM (SELECT day FROM lines UNION ALL SELECT day FROM booked)
), sales AS (
  SELECT order_id, max(day) AS sale_date, max(day) + 14 AS due_date,
         coalesce(sum(amount) FILTER (amount_description = 'Principal'), 0)::DECIMAL(18,2) AS principal
  FROM lines WHERE transaction_type = 'Order' AND order_id IS NOT NULL AND day IS NOT NULL GROUP BY order_id
), paid AS (
  SELECT order_id, min(day) AS paid_date FROM booked WHERE type = 'Payment' AND day IS NOT NULL GROUP BY order_id
)
SELECT order_id, sale_date, due_date, paid_date, principal
FROM sales LEFT JOIN paid USING (order_id), today
WHERE due_date < today AND (paid_date IS NULL OR paid_date > due_date)
