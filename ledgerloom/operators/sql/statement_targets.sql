-- requires: stage_settlement_lines, fee_summary, amount_type_totals
WITH t AS (
  SELECT period, country,
         coalesce(sum(amount) FILTER (WHERE amount_type IN ('ItemPrice', 'Promotion')), 0)::DECIMAL(18,2) AS target_1,
         coalesce(sum(amount) FILTER (WHERE amount_type NOT IN ('ItemPrice', 'Promotion')), 0)::DECIMAL(18,2) AS target_2
  FROM amount_type_totals GROUP BY ALL)
SELECT *, (target_1 + target_2)::DECIMAL(18,2) AS overall FROM t
