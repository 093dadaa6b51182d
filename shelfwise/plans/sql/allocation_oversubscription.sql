WITH f AS (
  SELECT row_pos, export_id,
         last_value(warehouse IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS warehouse,
         regexp_replace(trim(code), '\.0$', '') AS code, regexp_replace(trim(sku), '\.0$', '') AS sku, product_name, category, type, cogs, quantity
  FROM stock_lines),
clean AS (SELECT * FROM f WHERE code IS NOT NULL
            AND warehouse IN (SELECT warehouse FROM locations WHERE kind IN ('central', 'branch'))
            AND category IN (SELECT category FROM category_keep)),
central AS (SELECT * FROM clean WHERE warehouse IN (SELECT warehouse FROM locations WHERE kind = 'central')),
br AS (SELECT DISTINCT branch_id FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL),
res AS (SELECT regexp_replace(trim(sku), '\.0$', '') AS sku, sum(coalesce(in_transit, 0) - coalesce(reserved, 0)) AS n
        FROM reserve_lines WHERE system_balance > balance GROUP BY 1),
audit AS (SELECT c.*, coalesce(res.n, 0) AS n FROM central c LEFT JOIN res USING (sku)),
cq AS (SELECT code, sum(quantity - n) AS central_qty FROM audit GROUP BY code),
s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
wt AS (SELECT warehouse, coalesce(sum(cogs), 0) AS cogs FROM s WHERE warehouse IS NOT NULL GROUP BY 1),
r AS (SELECT * FROM wt WHERE warehouse NOT IN (SELECT warehouse FROM locations WHERE kind = 'central')),
sh AS (SELECT warehouse, CASE WHEN (SELECT sum(cogs) FROM r) = 0 THEN NULL ELSE
         ((((cogs * 10000)::HUGEINT) // (((SELECT sum(cogs) FROM r) * 100)::HUGEINT) + CASE WHEN 2 * abs(((cogs * 10000)::HUGEINT) % (((SELECT sum(cogs) FROM r) * 100)::HUGEINT)) > abs(((SELECT sum(cogs) FROM r) * 100)::HUGEINT) OR (2 * abs(((cogs * 10000)::HUGEINT) % (((SELECT sum(cogs) FROM r) * 100)::HUGEINT)) = abs(((SELECT sum(cogs) FROM r) * 100)::HUGEINT) AND (((cogs * 10000)::HUGEINT) // (((SELECT sum(cogs) FROM r) * 100)::HUGEINT)) % 2 <> 0) THEN sign((cogs * 10000)::HUGEINT) * sign(((SELECT sum(cogs) FROM r) * 100)::HUGEINT) ELSE 0 END) / 100)::DOUBLE END AS share
       FROM r),
bm AS (SELECT l.branch_id, l.warehouse, sh.share FROM locations l JOIN sh USING (warehouse) WHERE l.kind = 'branch'),
bs AS (SELECT br.branch_id, coalesce(arg_min(bm.share, bm.warehouse), 0)::DOUBLE AS share
       FROM br LEFT JOIN bm USING (branch_id) GROUP BY br.branch_id),
alloc AS (SELECT bs.branch_id, cq.code, cq.central_qty,
    CASE WHEN cq.central_qty <= 12 THEN cq.central_qty
         ELSE round_even(cq.central_qty::DECIMAL(24,6) * bs.share::DECIMAL(6,2), 0)::DOUBLE END AS allocated
  FROM cq CROSS JOIN bs),
per AS (SELECT code, any_value(central_qty) AS central_qty, sum(allocated) AS offered,
               count(*) FILTER (WHERE allocated > 0) AS branches
        FROM alloc GROUP BY code)
SELECT code, central_qty::DOUBLE AS central_qty, offered::DOUBLE AS offered,
       (offered - central_qty)::DOUBLE AS over, branches::INTEGER AS branches
FROM per WHERE offered > central_qty
