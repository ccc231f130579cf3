-- requires: stage_settlement_lines
WITH k AS (SELECT * FROM stage_settlement_lines
           WHERE amount_type IS NOT NULL AND transaction_type IS NOT NULL
             AND amount_description IS NOT NULL),
g AS (SELECT period, country, amount_type, transaction_type, amount_description,
             false AS is_total, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount
      FROM k GROUP BY period, country, amount_type, transaction_type, amount_description)
SELECT * FROM g
UNION ALL
SELECT period, country, NULL, NULL, NULL, true, sum(amount)::DECIMAL(18,2) FROM g GROUP BY period, country
