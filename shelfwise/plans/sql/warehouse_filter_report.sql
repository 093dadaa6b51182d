WITH f AS (
  SELECT last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code
  FROM stock_lines),
st AS (SELECT warehouse, count(*) AS n FROM f WHERE code IS NOT NULL AND warehouse IS NOT NULL GROUP BY 1),
sa AS (SELECT warehouse, count(DISTINCT line_id) AS n FROM sale_records WHERE warehouse IS NOT NULL GROUP BY 1),
w AS (SELECT warehouse FROM st UNION SELECT warehouse FROM sa)
SELECT w.warehouse, coalesce(st.n, 0)::BIGINT AS stock_lines, coalesce(sa.n, 0)::BIGINT AS sale_lines,
       l.kind
FROM w LEFT JOIN st USING (warehouse) LEFT JOIN sa USING (warehouse) LEFT JOIN locations l USING (warehouse)
