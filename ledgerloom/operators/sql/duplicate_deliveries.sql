SELECT any_value(CASE WHEN regexp_matches(source_file, 'Marketplace \d{2} - \d{4}')
            THEN regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 1) || '.' ||
                 regexp_extract(source_file, 'Marketplace (\d{2}) - (\d{4})', 2) END) AS period,
       any_value(nullif(regexp_extract(source_file, 'Marketplace \d{2} - \d{4}/([^/]+)/', 1), '')) AS country,
       source_file, line_no, count(*) AS copies
FROM settlement_lines GROUP BY source_file, line_no HAVING count(*) > 1
