WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
b AS (SELECT l.branch_id, regexp_replace(trim(s.code), '\.0$', '') AS code, s.sale_date, s.cogs
      FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch'),
m AS (SELECT branch_id, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
             coalesce(sum(cogs), 0)::DECIMAL(18,2) AS cogs
      FROM b WHERE code IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT a.branch_id, a.year, a.month, a.cogs, coalesce(p.cogs, 0)::DECIMAL(18,2) AS prev_cogs,
       CASE WHEN coalesce(p.cogs, 0) = 0 THEN NULL
            ELSE (a.cogs::DOUBLE - p.cogs::DOUBLE) / p.cogs::DOUBLE END AS growth
FROM m a LEFT JOIN m p ON p.branch_id = a.branch_id AND p.year = a.year - 1 AND p.month = a.month
