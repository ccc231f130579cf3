-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory, post_payment_journal, post_fee_journal, journals
SELECT period, country, journal, sum(dr)::DECIMAL(18,2) AS total_dr, sum(cr)::DECIMAL(18,2) AS total_cr,
       (sum(dr) - sum(cr))::DECIMAL(18,2) AS difference
FROM journals GROUP BY ALL
