WITH h AS (SELECT warehouse, sku, (year(month_start) * 12 + month(month_start))::INTEGER AS m, sum(cogs) AS stock
           FROM {{ingest_stock_history}} WHERE sku IS NOT NULL GROUP BY ALL),
b AS (SELECT min(year(month_start) * 12 + month(month_start))::INTEGER AS first, max(year(month_start) * 12 + month(month_start))::INTEGER AS last FROM {{ingest_stock_history}}),
s AS (SELECT warehouse, regexp_replace(trim(sku), '\.0$', '') AS sku, (year(sale_date) * 12 + month(sale_date))::INTEGER AS m, sum(coalesce(cogs, 0)) AS sold
      FROM (SELECT DISTINCT ON (line_id) * FROM sale_records) WHERE sku IS NOT NULL GROUP BY ALL),
now AS (SELECT warehouse, sku, stock AS now FROM h, b WHERE m = last AND stock > 0),
g AS (SELECT n.*, unnest(range(first, last + 1)) AS m FROM now n, b),
f AS (SELECT g.*, coalesce(stock, 0) AS stock, coalesce(sold, 0) AS sold FROM g
      LEFT JOIN h ON h.warehouse IS NOT DISTINCT FROM g.warehouse AND h.sku = g.sku AND h.m = g.m
      LEFT JOIN s ON s.warehouse IS NOT DISTINCT FROM g.warehouse AND s.sku = g.sku AND s.m = g.m),
d AS (SELECT *, greatest(stock - coalesce(lag(stock) OVER w, 0) + sold, 0) AS delivered FROM f WINDOW w AS (PARTITION BY warehouse, sku ORDER BY m)),
c AS (SELECT *, coalesce(sum(delivered) OVER (PARTITION BY warehouse, sku ORDER BY m DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later FROM d),
t AS (SELECT warehouse, sku, now, CASE WHEN m = first THEN greatest(now - later, 0) ELSE greatest(least(delivered, now - later), 0) END AS part,
             make_date(((last - 1) // 12)::INTEGER, ((last - 1) % 12 + 1)::INTEGER, 1) - make_date(((m - 1) // 12)::INTEGER, ((m - 1) % 12 + 1)::INTEGER, 1) AS age
      FROM c, b)
SELECT warehouse, sku, now::DECIMAL(18,2) AS stock_value, max(age) FILTER (part > 0)::INTEGER AS oldest_days,
       sum(part * age)::DOUBLE / now::DOUBLE AS avg_days
FROM t GROUP BY warehouse, sku, now
