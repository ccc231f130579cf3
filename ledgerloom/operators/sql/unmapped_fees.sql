-- requires: stage_settlement_lines
SELECT period, country, amount_description,
       (amount_description IN ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap',
                               'GiftWrapTax', 'Goodwill')
        OR (amount_description = 'MarketplaceFacilitatorTax-Principal' AND country = 'US'))
         AS is_order_component,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount
FROM stage_settlement_lines
WHERE amount_description IS NOT NULL
  AND amount_description NOT IN (SELECT amount_description FROM fee_accounts)
GROUP BY period, country, amount_description
