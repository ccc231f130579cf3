-- requires: stage_settlement_lines, strip_steps, resolve_skus, attach_products, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
WITH lines AS (
  SELECT period, country, order_id, resolved_sku AS sku, brand,
         row_number() OVER (PARTITION BY period, country, order_id ORDER BY abs(amount) DESC, resolved_sku) AS turn
  FROM attach_products JOIN stage_settlement_lines USING (source_file, line_no, period, country)
  WHERE amount_description = 'Principal' AND amount IS NOT NULL AND resolved_sku IS NOT NULL),
red AS (
  SELECT r.country, coalesce(brand, 'Multi-Brand') AS brand, sku, abs(delta) AS x
  FROM reconcile_orders r LEFT JOIN lines l
    ON l.turn = 1 AND l.period = r.period AND l.country = r.country AND l.order_id = r.order_id
  WHERE band = 'red'),
least_listed AS (SELECT sum(x) / 100 AS least FROM red),
skus AS (
  SELECT country, brand, sku, count(*) AS n, sum(x) AS s, sum(x) > 0 AND sum(x) >= any_value(least) AS listed
  FROM red, least_listed GROUP BY ALL),
brands AS (
  SELECT country, brand, sum(n) AS n, sum(s) AS s, coalesce(sum(s) FILTER (NOT listed), 0) AS own
  FROM skus GROUP BY ALL),
countries AS (
  SELECT country, sum(n) AS n, sum(s) AS s, coalesce(sum(own) FILTER (NOT (own > 0 AND own >= least)), 0) AS own
  FROM brands, least_listed GROUP BY ALL)
SELECT 'sku' AS level, country, brand, sku, n AS red_orders, s AS red_abs_delta, s AS own_delta FROM skus WHERE listed
UNION ALL
SELECT 'brand', country, brand, NULL, n, s, own FROM brands, least_listed WHERE own > 0 AND own >= least
UNION ALL
SELECT 'country', country, NULL, NULL, n, s, own FROM countries, least_listed WHERE own > 0 AND own >= least
