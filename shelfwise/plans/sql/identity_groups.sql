WITH RECURSIVE f AS (
  SELECT regexp_replace(trim(code), '\.0$', '') AS code, regexp_replace(trim(sku), '\.0$', '') AS sku
  FROM stock_lines
  UNION ALL
  SELECT regexp_replace(trim(code), '\.0$', ''), regexp_replace(trim(sku), '\.0$', '') FROM sale_records),
links AS (SELECT DISTINCT code, sku FROM f WHERE code IS NOT NULL AND sku IS NOT NULL),
e AS (SELECT 'c' || code AS a, 's' || sku AS b FROM links
      UNION SELECT 's' || sku, 'c' || code FROM links),
reach(n, m) AS (SELECT DISTINCT a, a FROM e
                UNION SELECT reach.n, e.b FROM reach JOIN e ON e.a = reach.m),
grp AS (SELECT n, min(m) FILTER (WHERE m LIKE 'c%') AS g FROM reach GROUP BY n),
sizes AS (SELECT g, count(*) FILTER (WHERE n LIKE 'c%') AS codes, count(*) FILTER (WHERE n LIKE 's%') AS skus
          FROM grp GROUP BY g)
SELECT substr(grp.n, 2) AS code, substr(grp.g, 2) AS group_id, sizes.codes::INTEGER AS codes,
       sizes.skus::INTEGER AS skus
FROM grp JOIN sizes USING (g) WHERE grp.n LIKE 'c%'
