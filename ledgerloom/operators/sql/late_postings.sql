-- requires: stage_settlement_lines
WITH d AS (
  SELECT *, CASE WHEN regexp_matches(posted_date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(posted_date, '%Y-%m-%d')
                 WHEN regexp_matches(posted_date, '^\d{2}\.\d{2}\.\d{4}$') THEN try_strptime(posted_date, '%d.%m.%Y') END AS posted
  FROM stage_settlement_lines WHERE amount IS NOT NULL)
SELECT period, country, count(*) AS late_lines, sum(amount)::DECIMAL(18,2) AS late_amount
FROM d WHERE posted < strptime('01.' || period, '%d.%m.%Y') GROUP BY ALL
