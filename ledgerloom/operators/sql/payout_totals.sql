-- requires: stage_settlement_lines
SELECT period, country, round(coalesce(sum(total_amount), 0), 2)::DECIMAL(18,2) AS payout,
       arg_min(currency, (source_file, line_no)) FILTER (WHERE currency IS NOT NULL) AS currency,
       count(DISTINCT settlement_id) AS settlement_count
FROM stage_settlement_lines GROUP BY ALL
