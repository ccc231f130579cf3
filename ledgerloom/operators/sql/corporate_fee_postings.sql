-- requires: stage_settlement_lines, fee_summary
SELECT f.period, f.country, f.amount_type, f.transaction_type, f.amount_description, a.account_id,
       CASE WHEN round(f.amount, 2) < 0 THEN abs(round(f.amount, 2)) ELSE 0 END::DECIMAL(18,2) AS dr,
       CASE WHEN round(f.amount, 2) < 0 THEN 0 ELSE round(f.amount, 2) END::DECIMAL(18,2) AS cr,
       f.amount_description || ' - Marketplace ' || f.period || f.country AS memo
FROM fee_summary f JOIN fee_accounts a USING (amount_description)
WHERE NOT f.is_total
  AND f.amount_description NOT IN ('Commission', 'FBAPerUnitFulfillmentFee', 'COMPENSATED_CLAWBACK', 'REVERSAL_REIMBURSEMENT')
