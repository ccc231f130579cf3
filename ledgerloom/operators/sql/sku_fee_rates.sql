-- requires: stage_settlement_lines, strip_steps, resolve_skus, attach_products
WITH l AS (
  SELECT a.resolved_sku, a.country, a.brand, s.amount_description, s.transaction_type, s.amount
  FROM attach_products a JOIN stage_settlement_lines s USING (source_file, line_no)
  WHERE a.resolved_sku IS NOT NULL AND s.amount IS NOT NULL),
g AS (SELECT resolved_sku, country, any_value(brand) AS brand,
        coalesce(sum(amount) FILTER (WHERE amount_description = 'Principal' AND transaction_type = 'Order'), 0)::DECIMAL(18,2) AS principal,
        coalesce(sum(amount) FILTER (WHERE amount_description = 'Commission'), 0)::DECIMAL(18,2) AS commission,
        coalesce(sum(amount) FILTER (WHERE amount_description = 'FBAPerUnitFulfillmentFee'), 0)::DECIMAL(18,2) AS fulfillment
      FROM l GROUP BY ALL)
SELECT *, CASE WHEN principal <> 0 THEN -commission::DOUBLE / principal::DOUBLE END AS commission_rate FROM g
