-- requires: stage_settlement_parsed, stage_settlement_lines
SELECT * FROM stage_settlement_lines
