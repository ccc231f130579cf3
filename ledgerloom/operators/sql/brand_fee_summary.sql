-- requires: stage_settlement_lines, strip_steps, resolve_skus, attach_products
WITH l AS (
  SELECT a.period, a.country, coalesce(a.brand, 'Multi-Brand') AS brand,
         s.amount_description, s.amount
  FROM attach_products a JOIN stage_settlement_lines s USING (source_file, line_no)
  WHERE s.amount_description IN ('Commission', 'FBAPerUnitFulfillmentFee') AND s.amount IS NOT NULL
), b AS (
  SELECT period, country, brand, false AS is_total,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'Commission'), 0)::DECIMAL(18,2) AS commission,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'FBAPerUnitFulfillmentFee'), 0)::DECIMAL(18,2) AS fulfillment
  FROM l GROUP BY ALL
), u AS (
  SELECT * FROM b
  UNION ALL
  SELECT period, country, NULL, true, sum(commission), sum(fulfillment) FROM b GROUP BY period, country
)
SELECT period, country, brand, is_total, commission::DECIMAL(18,2) AS commission,
       fulfillment::DECIMAL(18,2) AS fulfillment, (commission + fulfillment)::DECIMAL(18,2) AS total
FROM u
