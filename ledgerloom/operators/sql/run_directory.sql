-- requires: stage_settlement_lines
SELECT r.period, r.country, 'Marketplace ' || r.period || r.country AS period_label,
       c.region_label, c.recon_variant, c.levy_account_id
FROM (SELECT DISTINCT period, country FROM stage_settlement_lines) r
JOIN run_countries c ON c.country = r.country
