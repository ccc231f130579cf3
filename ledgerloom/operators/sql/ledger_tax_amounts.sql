-- requires: stage_ledger_order_lines
SELECT period, order_id,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS tax_all,
       coalesce(sum(amount) FILTER (WHERE type = 'Credit Memo'), 0)::DECIMAL(18,2) AS tax_credit_memo,
       coalesce(sum(amount) FILTER (WHERE type = 'Sales Order'), 0)::DECIMAL(18,2) AS tax_sales_order
FROM stage_ledger_order_lines
WHERE item = 'AVATAX' AND order_id IS NOT NULL
GROUP BY period, order_id
