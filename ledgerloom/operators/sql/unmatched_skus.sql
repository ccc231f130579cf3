-- requires: stage_settlement_lines, strip_steps, resolve_skus, attach_products
SELECT a.period, a.country, a.resolved_sku, count(*) AS line_count
FROM attach_products a JOIN stage_settlement_lines s USING (source_file, line_no)
WHERE s.amount_description IN ('Commission', 'FBAPerUnitFulfillmentFee')
  AND a.resolved_sku IS NOT NULL AND a.brand IS NULL
GROUP BY a.period, a.country, a.resolved_sku
