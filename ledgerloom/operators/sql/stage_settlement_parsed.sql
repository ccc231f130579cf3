-- Statement lines without repeated headers, one copy per line, with the run and parsed amounts.
SELECT source_file, line_no,
       CASE WHEN regexp_matches(source_file, 'Marketplace \d{2} - \d{4}')
            THEN regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 1) || '.' ||
                 regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 2) END AS period,
       nullif(regexp_extract(source_file, 'Marketplace \d{2} - \d{4}/([^/]+)/', 1), '') AS country,
       settlement_id,
       total_amount AS raw_total_amount,
       TRY_CAST(replace(trim(total_amount), ',', '.') AS DECIMAL(18,2)) AS total_amount,
       currency, transaction_type, order_id, amount_type, amount_description,
       amount AS raw_amount,
       TRY_CAST(replace(trim(amount), ',', '.') AS DECIMAL(18,2)) AS amount,
       posted_date, sku
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM settlement_lines
      WHERE settlement_id IS DISTINCT FROM 'settlement-id')
