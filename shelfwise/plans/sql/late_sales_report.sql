WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records WHERE sale_date IS NOT NULL),
d AS (SELECT sale_date, (CAST(timezone('UTC', loaded_at) AS DATE) - sale_date) AS delay FROM s)
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE delay > 3)::BIGINT AS late_lines,
       max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY ALL
