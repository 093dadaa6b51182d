WITH f AS (
  SELECT last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code,
         regexp_replace(trim(sku), '\.0$', '') AS sku, cogs
  FROM stock_lines),
rep AS (SELECT warehouse, sku, coalesce(sum(cogs), 0) AS c FROM f
        WHERE code IS NOT NULL AND warehouse IS NOT NULL AND sku IS NOT NULL GROUP BY ALL),
h AS (SELECT make_date(year, month, 1) AS month_start, warehouse,
             regexp_replace(trim(sku), '\.0$', '') AS sku, coalesce(sum(cogs), 0) AS c
      FROM stock_history GROUP BY ALL),
hl AS (SELECT warehouse, sku, c FROM h WHERE month_start = (SELECT max(month_start) FROM h))
SELECT coalesce(rep.warehouse, hl.warehouse) AS warehouse, coalesce(rep.sku, hl.sku) AS sku,
       coalesce(rep.c, 0)::DECIMAL(18,2) AS report_cogs, coalesce(hl.c, 0)::DECIMAL(18,2) AS history_cogs,
       (coalesce(rep.c, 0) - coalesce(hl.c, 0))::DECIMAL(18,2) AS diff
FROM rep FULL JOIN hl ON rep.warehouse = hl.warehouse AND rep.sku = hl.sku
