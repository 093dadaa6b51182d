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
br AS (SELECT DISTINCT branch_id FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL),
mem AS (SELECT l.branch_id, c.* FROM clean c JOIN locations l ON l.warehouse = c.warehouse AND l.kind = 'branch'),
cfirst AS (SELECT * FROM central QUALIFY row_number() OVER (PARTITION BY code ORDER BY export_id, row_pos) = 1),
rws AS (
  SELECT branch_id, row_pos, export_id, warehouse, code, sku, product_name, category, type, quantity, cogs,
         false AS is_central FROM mem
  UNION ALL
  SELECT br.branch_id, c.row_pos, c.export_id, c.warehouse, c.code, c.sku, c.product_name, c.category, c.type,
         0.0::DOUBLE, 0::DECIMAL(18,2), true
  FROM cfirst c CROSS JOIN br
  WHERE NOT EXISTS (SELECT 1 FROM mem m WHERE m.branch_id = br.branch_id AND m.code = c.code
                    AND (m.export_id < c.export_id OR (m.export_id = c.export_id AND m.row_pos < c.row_pos)))),
bst AS (SELECT branch_id, code, sku, product_name, category, type,
              sum(coalesce(quantity, 0))::DOUBLE AS stock_qty, sum(coalesce(cogs, 0))::DECIMAL(18,2) AS stock_cost
       FROM rws WHERE sku IS NOT NULL AND product_name IS NOT NULL AND type IS NOT NULL GROUP BY ALL)
SELECT * FROM bst
