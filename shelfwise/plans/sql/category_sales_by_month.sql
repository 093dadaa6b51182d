WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
f AS (
  SELECT last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code, category
  FROM stock_lines),
cat AS (SELECT code, min(category) AS category FROM f
        WHERE code IS NOT NULL AND category IS NOT NULL GROUP BY code)
SELECT c.category, year(s.sale_date)::INTEGER AS year, month(s.sale_date)::INTEGER AS month,
       count(*)::BIGINT AS lines,
       coalesce(sum(s.quantity), 0)::DOUBLE AS quantity,
       coalesce(sum(s.cogs), 0)::DECIMAL(18,2) AS cogs
FROM s LEFT JOIN cat c ON c.code = regexp_replace(trim(s.code), '\.0$', '')
GROUP BY ALL
