WITH s AS (SELECT code, (year * 12 + month)::INTEGER AS m, coalesce(quantity, 0) AS q, coalesce(cogs, 0) AS c FROM {{ingest_sales}}),
v AS (SELECT code, sum(c)::DECIMAL(18,2) AS value, min(m) AS first FROM s GROUP BY code),
r AS (SELECT code, sum(value) OVER (ORDER BY value DESC, code) - value AS before, sum(value) OVER () AS total FROM v WHERE value > 0),
k AS (SELECT code, unnest(range(first, (SELECT max(m) + 1 FROM s))) AS m FROM v),
u AS (SELECT k.code, k.m, coalesce(sum(s.q), 0) AS units FROM k LEFT JOIN s USING (code, m) GROUP BY ALL),
a AS (SELECT code, avg(units) AS avg_units, stddev_pop(units) AS spread FROM u GROUP BY code),
t AS (SELECT code, coalesce(sum(quantity), 0) AS stock FROM {{ingest_stock_report}} GROUP BY code),
j AS (SELECT v.code, v.value, before, total, avg_units, CASE WHEN avg_units > 0 THEN spread / avg_units END AS cv, coalesce(stock, 0) AS stock
      FROM v JOIN a USING (code) LEFT JOIN r USING (code) LEFT JOIN t USING (code))
SELECT code, value, CASE WHEN before < 0.80 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc,
       avg_units, cv, CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1 THEN 'Y' ELSE 'Z' END AS xyz,
       CASE WHEN avg_units > 0 THEN stock / avg_units * 30 END AS dsi
FROM j
