SELECT make_date(year, month, 1) AS month_start, warehouse,
       regexp_replace(trim(sku), '\.0$', '') AS sku,
       coalesce(sum(cogs), 0)::DECIMAL(18,2) AS cogs, count(*)::INTEGER AS rows
FROM stock_history GROUP BY ALL
