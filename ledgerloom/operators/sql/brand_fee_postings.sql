-- requires: stage_settlement_lines, strip_steps, resolve_skus, attach_products, brand_fee_summary
WITH b AS (
  SELECT s.*, r.account_id AS route, 'Marketplace ' || s.period || s.country AS label
  FROM brand_fee_summary s JOIN brand_routes r ON r.brand = s.brand WHERE NOT s.is_total)
SELECT period, country, 'commission' AS line_role, brand, route AS account_id,
       abs(commission)::DECIMAL(18,2) AS dr, 0::DECIMAL(18,2) AS cr, 'Commission - ' || label AS memo FROM b
UNION ALL
SELECT period, country, 'fulfillment', brand, '512', abs(fulfillment)::DECIMAL(18,2), 0::DECIMAL(18,2),
       'FBAPerUnitFulfillmentFee - ' || label FROM b
