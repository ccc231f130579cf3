SELECT 'product_catalog' AS table_name, sku AS key_value, count(*) AS row_count FROM product_catalog WHERE sku IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customer_codes', customer_code, count(*) FROM customer_codes WHERE customer_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fee_accounts', amount_description, count(*) FROM fee_accounts WHERE amount_description IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'brand_routes', brand, count(*) FROM brand_routes WHERE brand IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'run_countries', country, count(*) FROM run_countries WHERE country IS NOT NULL GROUP BY 2 HAVING count(*) > 1
