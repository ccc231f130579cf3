-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers, strip_steps, resolve_skus, attach_products, clawback_breakdown
SELECT source_file, line_no, period, country, '54' AS account_id,
       CASE WHEN amount_description = 'COMPENSATED_CLAWBACK' THEN coalesce(abs(amount), 0) ELSE 0 END::DECIMAL(18,2) AS dr,
       CASE WHEN amount_description = 'COMPENSATED_CLAWBACK' THEN 0 ELSE coalesce(abs(amount), 0) END::DECIMAL(18,2) AS cr,
       customer_internal_id AS name,
       amount_description || ' - Marketplace ' || period || country ||
         CASE WHEN order_id IS NULL THEN '' ELSE ' - ' || order_id END AS memo,
       product, brand, product_type AS technology
FROM clawback_breakdown
