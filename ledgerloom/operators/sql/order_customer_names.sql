-- requires: stage_ledger_order_lines
WITH kept AS (
  SELECT * FROM stage_ledger_order_lines l
  WHERE order_id IS NOT NULL
    AND (name IS NULL OR name NOT IN (SELECT name FROM tax_counterparties))
), firsts AS (
  SELECT period, order_id, name, min((source_file, line_no)) AS first_pos
  FROM kept GROUP BY period, order_id, name
)
SELECT period, order_id, arg_max_null(name, first_pos) AS name
FROM firsts GROUP BY period, order_id
