WITH f AS (
  SELECT row_pos, export_id,
         last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code,
         regexp_replace(trim(sku), '\.0$', '') AS sku,
         product_name, category, type, cogs, quantity
  FROM stock_lines)
SELECT * FROM f
WHERE code IS NOT NULL
  AND warehouse IN (SELECT warehouse FROM locations WHERE kind IN ('central', 'branch'))
  AND category IN (SELECT category FROM category_keep)
