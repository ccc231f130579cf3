-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders
WITH cm AS (SELECT period, order_id, coalesce(sum(amount), 0)::DECIMAL(18,2) AS credit_memo_amount
            FROM stage_ledger_order_lines
            WHERE type = 'Credit Memo' AND starts_with(item, 'PRD') AND order_id IS NOT NULL
            GROUP BY ALL)
SELECT r.period, r.country, r.order_id, r.delta, cm.credit_memo_amount
FROM reconcile_orders r JOIN cm ON cm.period = r.period AND cm.order_id = r.order_id
WHERE r.reason = 'Missing Refund'
