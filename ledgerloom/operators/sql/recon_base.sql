-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts
WITH j AS (
  SELECT p.*, coalesce(a.payment, 0) AS pay, coalesce(a.refund, 0) AS ref,
         t.tax_all, t.tax_credit_memo, t.tax_sales_order
  FROM order_component_pivot p
  LEFT JOIN ledger_order_amounts a ON a.period = p.period AND a.order_id = p.order_id
  LEFT JOIN ledger_tax_amounts t ON t.period = p.period AND t.order_id = p.order_id
), m AS (
  SELECT *,
    CASE WHEN principal < 0 THEN 0 ELSE pay END::DECIMAL(18,2) AS sale,
    CASE WHEN principal > 0 THEN 0 ELSE ref END::DECIMAL(18,2) AS credit,
    CASE WHEN country = 'US' AND mf_tax_principal <> 0 THEN
      coalesce(CASE WHEN principal = 0 THEN tax_all WHEN principal < 0 THEN tax_credit_memo
                    ELSE tax_sales_order END, 0)
      ELSE 0 END::DECIMAL(18,2) AS tax_adjust
  FROM j
)
SELECT *, (-mf_tax_principal - tax_adjust)::DECIMAL(18,2) AS mf_tax,
       (grand_total - sale - credit + tax_adjust)::DECIMAL(18,2) AS delta
FROM m
