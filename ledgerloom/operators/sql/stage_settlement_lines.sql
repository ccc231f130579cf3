-- requires: stage_settlement_parsed
SELECT source_file, line_no, period, country, 'Marketplace ' || period || country AS period_label,
       settlement_id, total_amount, currency, transaction_type, order_id, amount_type,
       amount_description, amount, posted_date, sku
FROM stage_settlement_parsed
WHERE NOT (raw_amount IS NOT NULL AND amount IS NULL)
  AND NOT (raw_total_amount IS NOT NULL AND total_amount IS NULL)
