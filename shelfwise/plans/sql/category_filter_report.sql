WITH f AS (
  SELECT last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code, category
  FROM stock_lines),
i AS (SELECT * FROM f WHERE code IS NOT NULL
        AND warehouse IN (SELECT warehouse FROM locations WHERE kind IN ('central', 'branch'))),
c AS (SELECT category, count(*) AS lines FROM i GROUP BY category)
SELECT category, lines::BIGINT AS lines,
       coalesce(category IN (SELECT category FROM category_keep), false) AS kept,
       coalesce(category NOT IN (SELECT category FROM category_keep)
                AND trim(category) IN (SELECT trim(category) FROM category_keep), false) AS near_miss
FROM c
