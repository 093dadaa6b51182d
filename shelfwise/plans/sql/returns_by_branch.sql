WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
b AS (SELECT l.branch_id, s.* FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch')
SELECT branch_id, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_lines,
       (0 - coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0))::DOUBLE AS returned_qty,
       (0 - coalesce(sum(cogs) FILTER (WHERE quantity < 0), 0))::DECIMAL(18,2) AS returned_cogs,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) = 0 THEN NULL
            ELSE (0 - coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0))
                 / sum(quantity) FILTER (WHERE quantity > 0) END AS return_rate
FROM b GROUP BY ALL
