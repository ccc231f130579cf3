-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers
WITH kept AS (
  SELECT * FROM attach_customers
  WHERE order_id IS NOT NULL AND customer_internal_id IS NOT NULL AND amount IS NOT NULL
    AND (amount_description IN ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap',
                                'GiftWrapTax', 'Goodwill')
         OR (amount_description = 'MarketplaceFacilitatorTax-Principal' AND country = 'US'))
), p AS (
  SELECT period, country, order_id, any_value(name) AS name,
         any_value(customer_code) AS customer_code,
         any_value(customer_internal_id) AS customer_internal_id,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'Principal'), 0) AS principal,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'Shipping'), 0) AS shipping,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'Tax'), 0) AS tax,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'ShippingTax'), 0) AS shipping_tax,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'GiftWrap'), 0) AS gift_wrap,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'GiftWrapTax'), 0) AS gift_wrap_tax,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'Goodwill'), 0) AS goodwill,
         coalesce(sum(amount) FILTER (WHERE amount_description = 'MarketplaceFacilitatorTax-Principal'), 0) AS mf_tax_principal
  FROM kept GROUP BY period, country, order_id
)
SELECT *, (principal + shipping + tax + shipping_tax + gift_wrap + gift_wrap_tax + goodwill
           + mf_tax_principal)::DECIMAL(18,2) AS grand_total
FROM p
