WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records)
SELECT warehouse, count(*)::BIGINT AS lines,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity,
       coalesce(sum(cogs), 0)::DECIMAL(18,2) AS cogs
FROM s WHERE warehouse IS NOT NULL GROUP BY warehouse
