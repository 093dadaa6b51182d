WITH f AS (
  SELECT row_pos, export_id,
         last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code, regexp_replace(trim(sku), '\.0$', '') AS sku, product_name, category, type, cogs, quantity
  FROM stock_lines),
clean AS (SELECT * FROM f WHERE code IS NOT NULL
            AND warehouse IN (SELECT warehouse FROM locations WHERE kind IN ('central', 'branch'))
            AND category IN (SELECT category FROM category_keep)),
central AS (SELECT * FROM clean WHERE warehouse IN (SELECT warehouse FROM locations WHERE kind = 'central')),
br AS (SELECT DISTINCT branch_id FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL)
SELECT warehouse, count(*)::BIGINT AS lines, count(DISTINCT code)::BIGINT AS codes,
  coalesce(sum(quantity), 0)::DOUBLE AS quantity, coalesce(sum(cogs), 0)::DECIMAL(18,2) AS cogs
FROM clean GROUP BY warehouse
