WITH hh AS (SELECT *, (year(month_start) * 12 + month(month_start))::INTEGER AS m FROM {{ingest_stock_history}}),
b AS (SELECT min(m) AS first, max(m) AS last FROM hh),
l AS (SELECT branch_id, warehouse FROM locations WHERE kind = 'branch'),
h AS (SELECT branch_id, sku, m, sum(cogs) AS value FROM hh JOIN l USING (warehouse) WHERE sku IS NOT NULL GROUP BY ALL),
s AS (SELECT branch_id, regexp_replace(trim(sku), '\.0$', '') AS sku, (year(sale_date) * 12 + month(sale_date))::INTEGER AS m, sum(coalesce(quantity, 0)) AS units
      FROM (SELECT DISTINCT ON (line_id) * FROM sale_records) JOIN l USING (warehouse), b
      WHERE sku IS NOT NULL AND year(sale_date) * 12 + month(sale_date) BETWEEN first AND last GROUP BY ALL),
p AS (SELECT branch_id, sku, min(m) AS start FROM (SELECT branch_id, sku, m FROM h UNION ALL SELECT branch_id, sku, m FROM s) GROUP BY ALL),
g AS (SELECT p.*, unnest(range(start, last + 1)) AS m FROM p, b),
f AS (SELECT g.*, coalesce(value, 0) AS value, coalesce(units, 0) AS units FROM g LEFT JOIN h USING (branch_id, sku, m) LEFT JOIN s USING (branch_id, sku, m)),
e AS (SELECT *, m > start AND value <= 0 AND lag(value) OVER (PARTITION BY branch_id, sku ORDER BY m) <= 0 AS empty FROM f),
u AS (SELECT branch_id, sku, avg(units) FILTER (NOT empty) AS usual FROM e GROUP BY ALL),
x AS (SELECT branch_id, sku, usual, count(*) FILTER (empty)::INTEGER AS empty_months,
             coalesce(sum(usual - units) FILTER (empty AND usual - units >= 0.001), 0) AS lost
      FROM e JOIN u USING (branch_id, sku) GROUP BY ALL)
SELECT branch_id, sku, empty_months, usual AS usual_qty, lost AS lost_qty FROM x WHERE lost > 0
