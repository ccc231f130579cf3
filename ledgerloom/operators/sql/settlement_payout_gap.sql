-- requires: stage_settlement_parsed, stage_settlement_lines, stage_settlement_rejects
WITH t AS (SELECT settlement_id, any_value(period) AS period, any_value(country) AS country,
                  sum(total_amount)::DECIMAL(18,2) AS payout, sum(amount)::DECIMAL(18,2) AS line_sum
           FROM stage_settlement_lines GROUP BY settlement_id),
r AS (SELECT settlement_id, count(*) AS rejected_lines FROM stage_settlement_rejects GROUP BY ALL)
SELECT t.settlement_id, t.period, t.country, t.payout, t.line_sum, (t.payout - t.line_sum)::DECIMAL(18,2) AS gap,
       coalesce(r.rejected_lines, 0) AS rejected_lines
FROM t LEFT JOIN r USING (settlement_id)
