-- requires: stage_settlement_parsed, stage_settlement_lines
SELECT settlement_id, any_value(period) AS period, any_value(country) AS country,
       sum(total_amount)::DECIMAL(18,2) AS payout, sum(amount)::DECIMAL(18,2) AS line_sum,
       (sum(total_amount) - sum(amount))::DECIMAL(18,2) AS gap, count(amount) AS line_count
FROM stage_settlement_lines GROUP BY settlement_id
