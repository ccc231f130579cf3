-- requires: stage_settlement_lines, strip_steps
SELECT raw_sku, stripped_sku, steps FROM strip_steps
