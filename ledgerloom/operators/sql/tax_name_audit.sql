-- requires: stage_ledger_order_lines
SELECT period, name, count(*) AS line_count
FROM stage_ledger_order_lines
WHERE name NOT IN (SELECT name FROM tax_counterparties) AND contains(name, 'Tax')
GROUP BY period, name
