-- requires: stage_settlement_lines
WITH RECURSIVE s(raw_sku, cur, steps) AS (
  SELECT DISTINCT sku, sku, 0 FROM stage_settlement_lines WHERE sku IS NOT NULL
  UNION ALL
  SELECT raw_sku, nxt, steps + 1 FROM (
    SELECT raw_sku, steps, cur,
      CASE WHEN NOT (contains(cur, '.') OR (contains(cur, '-')
                     AND right(cur, 3) NOT IN ('N01', '-01', '-02', '-03', '-04', '-05')))
             THEN cur
           WHEN len(list_filter(string_split(cur, '.'), lambda x: x <> '')) = 0 THEN cur
           WHEN len(list_filter(string_split(cur, '.'), lambda x: x <> '' AND contains(x, '-'))) > 0
             THEN regexp_extract(list_filter(string_split(cur, '.'), lambda x: x <> '' AND contains(x, '-'))[1], '^(.*)-', 1)
           ELSE list_filter(string_split(cur, '.'), lambda x: x <> '')[-1] END AS nxt
    FROM s) t
  WHERE nxt <> cur
)
SELECT raw_sku, arg_max(cur, steps) AS stripped_sku, max(steps)::BIGINT AS steps
FROM s GROUP BY raw_sku
