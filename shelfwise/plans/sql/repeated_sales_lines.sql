SELECT line_id, count(*)::INTEGER AS copies,
       (count(DISTINCT (sale_date, warehouse, code, sku, quantity, cogs, loaded_at)) = 1
        AND count(*) = count(*) FILTER (WHERE true)) AS identical
FROM sale_records GROUP BY line_id HAVING count(*) >= 2
