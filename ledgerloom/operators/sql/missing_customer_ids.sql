-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers
SELECT a.source_file, a.line_no, a.period, a.country, a.order_id, a.amount_description,
       a.amount, s.posted_date, a.name, a.customer_internal_id
FROM attach_customers a
JOIN stage_settlement_lines s USING (source_file, line_no)
WHERE a.amount_description = 'Principal' AND a.customer_internal_id IS NULL
