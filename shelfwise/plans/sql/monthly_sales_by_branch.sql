WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
b AS (SELECT l.branch_id, regexp_replace(trim(s.code), '\.0$', '') AS code, s.sale_date,
             s.quantity, s.cogs
      FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch')
SELECT branch_id, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       count(*)::BIGINT AS lines, count(DISTINCT code)::BIGINT AS codes,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity,
       coalesce(sum(cogs), 0)::DECIMAL(18,2) AS cogs
FROM b WHERE code IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
