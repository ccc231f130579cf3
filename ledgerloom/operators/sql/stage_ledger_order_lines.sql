-- Ledger order lines with the period and accounting-format amounts parsed.
WITH cleaned AS (
  SELECT *, trim(regexp_replace(amount, '[,$£€â' || chr(130) || '¬]|Can', '', 'g')) AS a0
  FROM ledger_order_lines
), signed AS (
  SELECT *, regexp_matches(a0, '^\(.*\)$') AS wrapped,
         regexp_replace(trim(CASE WHEN regexp_matches(a0, '^\(.*\)$')
                                  THEN regexp_extract(a0, '^\((.*)\)$', 1) ELSE a0 END),
                        '^--', '-') AS a1
  FROM cleaned
), parsed AS (
  SELECT *, CASE WHEN wrapped THEN -TRY_CAST(a1 AS DECIMAL(18,2))
                 ELSE TRY_CAST(a1 AS DECIMAL(18,2)) END AS parsed_amount
  FROM signed
)
SELECT source_file, line_no,
       regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 1) || '.' ||
       regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 2) AS period,
       txn_internal_id, document_number, order_id, name, type, item, quantity,
       parsed_amount AS amount
FROM parsed
WHERE NOT (amount IS NOT NULL AND parsed_amount IS NULL)
