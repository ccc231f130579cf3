-- requires: stage_settlement_lines, fee_summary
SELECT period, country, amount_type, sum(amount)::DECIMAL(18,2) AS amount
FROM fee_summary WHERE NOT is_total GROUP BY ALL
