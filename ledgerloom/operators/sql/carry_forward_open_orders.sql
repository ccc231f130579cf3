-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, ledger_order_amounts, ledger_tax_amounts
WITH lines AS (
  SELECT *, substr(period, 4, 4)::INT * 12 + substr(period, 1, 2)::INT AS month
  FROM stage_settlement_lines
  WHERE order_id IS NOT NULL AND amount IS NOT NULL
    AND (amount_description IN ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap', 'GiftWrapTax', 'Goodwill')
         OR (country = 'US' AND amount_description = 'MarketplaceFacilitatorTax-Principal'))
), orders AS (
  SELECT country, order_id, sum(amount) AS settled, min(month) AS first_month, max(month) AS last_month,
         bool_or(amount_description = 'MarketplaceFacilitatorTax-Principal' AND amount <> 0) AS withheld
  FROM lines GROUP BY ALL
), paid AS (
  SELECT order_id, sum(payment + refund) AS paid FROM ledger_order_amounts GROUP BY ALL
), taxed AS (
  SELECT order_id, sum(tax_all) AS tax FROM ledger_tax_amounts GROUP BY ALL
), balances AS (
  SELECT country, order_id, settled, coalesce(paid, 0) AS paid,
         CASE WHEN withheld THEN coalesce(tax, 0) ELSE 0 END AS tax, first_month, last_month
  FROM orders LEFT JOIN paid USING (order_id) LEFT JOIN taxed USING (order_id)
)
SELECT country, order_id, settled::DECIMAL(18,2) AS settled, paid::DECIMAL(18,2) AS paid, tax::DECIMAL(18,2) AS tax,
       (settled - paid + tax)::DECIMAL(18,2) AS balance,
       printf('%02d.%d', (first_month - 1) % 12 + 1, (first_month - 1) // 12) AS first_period,
       printf('%02d.%d', (last_month - 1) % 12 + 1, (last_month - 1) // 12) AS last_period,
       (SELECT max(month) FROM lines) - last_month AS months_open
FROM balances WHERE abs(settled - paid + tax) > 20
