-- requires: stage_settlement_lines, strip_steps, resolve_skus
SELECT s.source_file, s.line_no, s.period, s.country, s.sku AS raw_sku,
       r.sku AS resolved_sku, coalesce(r.cleaned, false) AS cleaned,
       p.product, p.brand, p.product_type, p.product_internal_id
FROM stage_settlement_lines s
LEFT JOIN resolve_skus r ON r.raw_sku = s.sku
LEFT JOIN product_catalog p ON p.sku = r.sku
