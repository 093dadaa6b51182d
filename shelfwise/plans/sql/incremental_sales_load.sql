SELECT line_id, sale_date, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       warehouse, regexp_replace(trim(code), '\.0$', '') AS code,
       regexp_replace(trim(sku), '\.0$', '') AS sku,
       quantity::DOUBLE AS quantity, cogs::DECIMAL(18,2) AS cogs, loaded_at
FROM (SELECT DISTINCT ON (line_id) * FROM sale_records)
WHERE sale_date IS NOT NULL AND warehouse IS NOT NULL AND code IS NOT NULL
