-- requires: stage_settlement_lines, stage_ledger_order_lines, order_customer_names, attach_customers, strip_steps, resolve_skus, attach_products
WITH l AS (
  SELECT s.*, c.customer_internal_id AS customer,
         coalesce(p.brand, 'Multi-Brand') IN (SELECT brand FROM brand_routes) AS routed,
         s.amount_description IN ('Principal', 'Shipping', 'Tax', 'ShippingTax', 'GiftWrap', 'GiftWrapTax', 'Goodwill')
           OR (s.amount_description = 'MarketplaceFacilitatorTax-Principal' AND s.country = 'US') AS of_order
  FROM stage_settlement_lines s JOIN attach_customers c USING (source_file, line_no)
  JOIN attach_products p USING (source_file, line_no)
  WHERE s.amount IS NOT NULL),
traced AS (
  SELECT *, CASE
    WHEN of_order THEN CASE WHEN order_id IS NOT NULL AND customer IS NOT NULL THEN 'JE1:order' ELSE 'no customer' END
    WHEN amount_description = 'Commission' THEN if(routed, 'JE2:commission', 'no brand route')
    WHEN amount_description = 'FBAPerUnitFulfillmentFee' THEN if(routed, 'JE2:fulfillment', 'no brand route')
    WHEN amount_description = 'COMPENSATED_CLAWBACK' THEN 'JE2:clawback'
    WHEN amount_description = 'REVERSAL_REIMBURSEMENT' THEN 'JE2:reimbursement'
    WHEN amount_description IN (SELECT amount_description FROM fee_accounts)
      THEN if(amount_type IS NOT NULL AND transaction_type IS NOT NULL, 'JE2:corporate_fee', 'incomplete line')
    ELSE 'no account' END AS way
  FROM l)
SELECT source_file, line_no, period, country, order_id, amount_description, amount,
       CASE WHEN way LIKE 'JE_:%' THEN left(way, 3) END AS journal, CASE WHEN way LIKE 'JE_:%' THEN substr(way, 5) END AS line_role,
       CASE WHEN way NOT LIKE 'JE_:%' THEN way END AS reason
FROM traced
