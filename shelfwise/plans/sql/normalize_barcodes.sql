WITH u AS (
  SELECT DISTINCT sku AS raw_sku, 'sale_records' AS t FROM sale_records WHERE sku IS NOT NULL
  UNION SELECT DISTINCT sku, 'stock_lines' FROM stock_lines WHERE sku IS NOT NULL
  UNION SELECT DISTINCT sku, 'stock_history' FROM stock_history WHERE sku IS NOT NULL
  UNION SELECT DISTINCT sku, 'reserve_lines' FROM reserve_lines WHERE sku IS NOT NULL)
SELECT raw_sku, regexp_replace(trim(raw_sku), '\.0$', '') AS sku,
       regexp_full_match(regexp_replace(trim(raw_sku), '\.0$', ''), '[0-9]{13}') AS valid,
       count(DISTINCT t)::INTEGER AS tables
FROM u GROUP BY raw_sku
