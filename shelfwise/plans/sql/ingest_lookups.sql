WITH p AS (SELECT regexp_replace(trim(code), '\.0$', '') AS code, count(*) AS pack_rows,
                  CASE WHEN count(*) = 1 THEN any_value(box_qty) END AS box_qty
           FROM pack_sizes GROUP BY 1),
d AS (SELECT DISTINCT regexp_replace(trim(code), '\.0$', '') AS code FROM delisted_codes),
r AS (SELECT regexp_replace(trim(code), '\.0$', '') AS code,
             sum(coalesce(in_transit, 0) - coalesce(reserved, 0)) FILTER (WHERE system_balance > balance) AS n
      FROM reserve_lines GROUP BY 1),
k AS (SELECT code FROM p UNION SELECT code FROM d UNION SELECT code FROM r)
SELECT k.code, coalesce(p.pack_rows, 0)::INTEGER AS pack_rows, p.box_qty::DOUBLE AS box_qty,
       (d.code IS NOT NULL) AS delisted, r.n::DOUBLE AS open_not_removed
FROM k LEFT JOIN p USING (code) LEFT JOIN d USING (code) LEFT JOIN r USING (code)
WHERE k.code IS NOT NULL
