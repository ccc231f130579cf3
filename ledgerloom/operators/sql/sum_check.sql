-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory, post_payment_journal, post_fee_journal, journals, bank_amounts, amount_type_totals, statement_targets, payout_totals
WITH b AS (
  SELECT period, country,
         coalesce(sum(bank) FILTER (WHERE journal = 'JE1'), 0) AS b1,
         coalesce(sum(bank) FILTER (WHERE journal = 'JE2'), 0) AS b2
  FROM bank_amounts GROUP BY ALL)
SELECT t.period, t.country, coalesce(b.b1, 0)::DECIMAL(18,2) AS bank_je1,
       coalesce(b.b2, 0)::DECIMAL(18,2) AS bank_je2, t.target_1, t.target_2, t.overall,
       (coalesce(b.b1, 0) - t.target_1)::DECIMAL(18,2) AS diff_je1,
       (coalesce(b.b2, 0) - t.target_2)::DECIMAL(18,2) AS diff_je2,
       (coalesce(b.b1, 0) + coalesce(b.b2, 0) - t.overall)::DECIMAL(18,2) AS overall_difference,
       p.payout
FROM statement_targets t LEFT JOIN b USING (period, country)
LEFT JOIN payout_totals p USING (period, country)
