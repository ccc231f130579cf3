-- requires: stage_settlement_parsed
SELECT source_file, line_no, period, country, settlement_id
FROM stage_settlement_parsed
WHERE (raw_amount IS NOT NULL AND amount IS NULL)
   OR (raw_total_amount IS NOT NULL AND total_amount IS NULL)
