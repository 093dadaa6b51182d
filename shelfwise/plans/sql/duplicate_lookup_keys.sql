WITH ev AS (SELECT regexp_replace(trim(code), '\.0$', '') AS k, abc, xyz, dsi, doh, margin, count(*) AS n
            FROM evaluation_scores GROUP BY ALL),
pk AS (SELECT regexp_replace(trim(code), '\.0$', '') AS k, box_qty, count(*) AS n
       FROM pack_sizes GROUP BY ALL),
rs AS (SELECT regexp_replace(trim(sku), '\.0$', '') AS k, regexp_replace(trim(code), '\.0$', '') AS c,
              system_balance, balance, in_transit, reserved, count(*) AS n
       FROM reserve_lines GROUP BY ALL),
per AS (SELECT 'evaluation_scores' AS lookup, k, sum(n) AS rows, count(*) AS variants FROM ev GROUP BY k
        UNION ALL
        SELECT 'pack_sizes', k, sum(n), count(*) FROM pk GROUP BY k
        UNION ALL
        SELECT 'reserve_lines', k, sum(n), count(*) FROM rs GROUP BY k)
SELECT lookup, k AS key_value, rows::INTEGER AS rows, variants > 1 AS conflicting
FROM per WHERE k IS NOT NULL AND rows >= 2
