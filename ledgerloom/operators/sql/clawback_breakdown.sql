-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers, strip_steps, resolve_skus, attach_products
SELECT c.source_file, c.line_no, c.period, c.country, c.order_id, c.amount_description, c.amount,
       c.customer_internal_id, coalesce(p.product, 'Corporate') AS product,
       coalesce(p.brand, 'Multi-Brand') AS brand, coalesce(p.product_type, 'Corporate') AS product_type
FROM attach_customers c JOIN attach_products p USING (source_file, line_no)
WHERE c.amount_description IN ('COMPENSATED_CLAWBACK', 'REVERSAL_REIMBURSEMENT')
