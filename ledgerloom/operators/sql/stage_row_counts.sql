-- requires: stage_settlement_parsed, stage_settlement_lines, stage_settlement_rejects, stage_ledger_order_lines, stage_ledger_payment_lines, order_customer_names, attach_customers, order_component_pivot, ledger_order_amounts, ledger_tax_amounts, recon_base, reconcile_orders, delta_totals, payment_lines, levy_lines, sales_tax_line, strip_steps, resolve_skus, attach_products, brand_fee_summary, brand_fee_postings, clawback_breakdown, clawback_postings, fee_summary, corporate_fee_postings, run_directory, post_payment_journal, post_fee_journal
WITH raw AS (
  SELECT CASE WHEN regexp_matches(source_file, 'Marketplace \d{2} - \d{4}')
            THEN regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 1) || '.' ||
                 regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 2) END AS period,
         nullif(regexp_extract(source_file, 'Marketplace \d{2} - \d{4}/([^/]+)/', 1), '') AS country
  FROM settlement_lines),
c AS (
  SELECT period, country, 'raw' AS stage, count(*) AS n FROM raw GROUP BY ALL
  UNION ALL SELECT period, country, 'staged', count(*) FROM stage_settlement_lines GROUP BY ALL
  UNION ALL SELECT period, country, 'rejected', count(*) FROM stage_settlement_rejects GROUP BY ALL
  UNION ALL SELECT period, country, 'enriched', count(*) FROM attach_customers GROUP BY ALL
  UNION ALL SELECT period, country, 'recon_orders', count(*) FROM reconcile_orders GROUP BY ALL
  UNION ALL SELECT period, country, 'je1_lines', count(*) FROM post_payment_journal GROUP BY ALL
  UNION ALL SELECT period, country, 'je2_lines', count(*) FROM post_fee_journal GROUP BY ALL),
g AS (SELECT DISTINCT r.period, r.country, s.stage FROM raw r,
        (VALUES ('raw'), ('staged'), ('rejected'), ('enriched'), ('recon_orders'), ('je1_lines'), ('je2_lines')) s(stage))
SELECT g.period, g.country, g.stage, coalesce(c.n, 0) AS row_count
FROM g LEFT JOIN c ON c.period IS NOT DISTINCT FROM g.period AND c.country IS NOT DISTINCT FROM g.country AND c.stage = g.stage
