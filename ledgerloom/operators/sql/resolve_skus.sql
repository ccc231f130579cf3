-- requires: stage_settlement_lines, strip_steps
WITH raw AS (SELECT DISTINCT sku AS raw_sku FROM stage_settlement_lines WHERE sku IS NOT NULL),
keys AS (
  SELECT sku, sku AS key FROM product_catalog WHERE asin IS NOT NULL AND asin <> ''
  UNION SELECT sku, asin FROM product_catalog WHERE asin IS NOT NULL AND asin <> ''
),
sub AS (
  SELECT r.raw_sku, min_by(k.sku, (-length(k.sku), k.sku)) AS sku
  FROM raw r JOIN keys k ON position(k.key IN r.raw_sku) > 0
  WHERE r.raw_sku NOT IN (SELECT sku FROM product_catalog) AND NOT ends_with(r.raw_sku, 'N01')
  GROUP BY r.raw_sku
)
SELECT r.raw_sku,
       CASE WHEN r.raw_sku IN (SELECT sku FROM product_catalog) THEN r.raw_sku
            WHEN s.sku IS NOT NULL THEN s.sku ELSE st.stripped_sku END AS sku,
       (r.raw_sku NOT IN (SELECT sku FROM product_catalog) AND s.sku IS NOT NULL) AS cleaned
FROM raw r LEFT JOIN sub s USING (raw_sku) LEFT JOIN strip_steps st USING (raw_sku)
