-- requires: stage_settlement_lines, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory, post_payment_journal, post_fee_journal
SELECT 'JE1' AS journal, period, country, line_role, external_id, account_id, dr, cr, name, memo,
       department, product, brand, technology, channel, region FROM post_payment_journal
UNION ALL
SELECT 'JE2', period, country, line_role, external_id, account_id, dr, cr, name, memo,
       department, product, brand, technology, channel, region FROM post_fee_journal
