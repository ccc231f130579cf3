-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
WITH o AS (SELECT period, country, order_id FROM reconcile_orders WHERE reason = 'Missing Refund'),
l AS (SELECT l.*, o.country FROM stage_ledger_order_lines l
      JOIN o ON o.period = l.period AND o.order_id = l.order_id
      WHERE starts_with(l.item, 'PRD')),
k AS (SELECT * FROM l WHERE (period, country, order_id) NOT IN
        (SELECT (period, country, order_id) FROM l WHERE type = 'Credit Memo'))
SELECT source_file, line_no, period, country, order_id, txn_internal_id, type, item, amount,
       count(*) OVER (PARTITION BY period, txn_internal_id) AS line_count
FROM k
