-- Ledger payments after each file's header row, with parsed amounts.
WITH headers AS (
  SELECT source_file, min(line_no) AS header_line_no FROM ledger_payment_lines
  WHERE name = 'Name' AND type = 'Type' GROUP BY source_file
), body AS (
  SELECT p.*, TRY_CAST(replace(trim(p.amount), ',', '') AS DECIMAL(18,2)) AS parsed_amount
  FROM ledger_payment_lines p JOIN headers h USING (source_file)
  WHERE p.line_no > h.header_line_no
)
SELECT source_file, line_no,
       regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 1) || '.' ||
       regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 2) AS period,
       name, memo AS order_id, type, parsed_amount AS amount, account_internal_id, date
FROM body
WHERE NOT (amount IS NOT NULL AND parsed_amount IS NULL)
