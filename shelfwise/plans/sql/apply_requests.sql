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
mem AS (SELECT l.branch_id, c.* FROM clean c JOIN locations l ON l.warehouse = c.warehouse AND l.kind = 'branch'),
cfirst AS (SELECT * FROM central QUALIFY row_number() OVER (PARTITION BY code ORDER BY export_id, row_pos) = 1),
rws AS (
  SELECT branch_id, row_pos, export_id, warehouse, code, sku, product_name, category, type, quantity, cogs,
         false AS is_central FROM mem
  UNION ALL
  SELECT br.branch_id, c.row_pos, c.export_id, c.warehouse, c.code, c.sku, c.product_name, c.category, c.type,
         0.0::DOUBLE, 0::DECIMAL(18,2), true
  FROM cfirst c CROSS JOIN br
  WHERE NOT EXISTS (SELECT 1 FROM mem m WHERE m.branch_id = br.branch_id AND m.code = c.code
                    AND (m.export_id < c.export_id OR (m.export_id = c.export_id AND m.row_pos < c.row_pos)))),
bst AS (SELECT branch_id, code, sku, product_name, category, type,
              sum(coalesce(quantity, 0))::DOUBLE AS stock_qty, sum(coalesce(cogs, 0))::DECIMAL(18,2) AS stock_cost
       FROM rws WHERE sku IS NOT NULL AND product_name IS NOT NULL AND type IS NOT NULL GROUP BY ALL),
bsales AS (SELECT l.branch_id, regexp_replace(trim(s.code), '\.0$', '') AS code, s.sale_date, s.quantity, s.cogs
           FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch'),
mon AS (SELECT branch_id, code, year(sale_date) AS y, month(sale_date) AS m, coalesce(sum(quantity), 0) AS q
        FROM bsales WHERE code IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
av AS (SELECT branch_id, code, round_even(sum(q) / count(*), 0)::DOUBLE AS avg_sales FROM mon GROUP BY ALL),
ev AS (SELECT regexp_replace(trim(code), '\.0$', '') AS code, abc, xyz,
              CASE WHEN isnan(dsi) THEN NULL ELSE dsi END AS dsi,
              CASE WHEN isnan(doh) THEN NULL ELSE doh END AS doh,
              CASE WHEN isnan(margin) THEN NULL ELSE margin END AS margin
       FROM evaluation_scores WHERE code IS NOT NULL),
sc AS (SELECT code, first(abc) AS abc, first(xyz) AS xyz, first(dsi) AS dsi, first(doh) AS doh, first(margin) AS margin
       FROM ev GROUP BY code HAVING count(*) = 1),
box AS (SELECT regexp_replace(trim(code), '\.0$', '') AS code, CASE WHEN count(*) = 1 THEN first(box_qty) END AS box_qty
        FROM pack_sizes WHERE code IS NOT NULL GROUP BY 1),
dl AS (SELECT DISTINCT regexp_replace(trim(code), '\.0$', '') AS code FROM delisted_codes WHERE code IS NOT NULL),
j AS (SELECT b.*, a.avg_sales, al.allocated AS alloc_raw, (al.code IS NOT NULL) AS has_offer, bx.box_qty,
             sc.abc, sc.xyz, sc.dsi, sc.doh, sc.margin, (sc.code IS NOT NULL) AS has_scores
      FROM bst b LEFT JOIN av a USING (branch_id, code) LEFT JOIN alloc al USING (branch_id, code)
           LEFT JOIN box bx ON bx.code = b.code LEFT JOIN sc ON sc.code = b.code
      WHERE b.code NOT IN (SELECT code FROM dl)),
k AS (SELECT *, coalesce(alloc_raw, 0) AS allocated, abc || xyz AS cls,
             CASE WHEN box_qty = 0 THEN NULL ELSE round_even((avg_sales - stock_qty) / box_qty, 0) * box_qty END AS need
      FROM j),
form AS (SELECT branch_id, code, sku, product_name, category, type, CASE
    WHEN NOT has_scores THEN 'C'
    WHEN cls IN ('AX','AY','BX') AND dsi <= 90 AND margin > 54.47 THEN 'A'
    WHEN cls IN ('AX','AY','BX') AND dsi > 90 AND margin <= 54.47 AND doh <= 180 THEN 'B'
    WHEN cls IN ('AX','AY','BX') AND dsi > 90 AND margin <= 54.47 AND doh > 180 THEN 'C'
    WHEN cls IN ('AZ','BY','CX') AND dsi <= 90 AND margin > 54.47 THEN 'B'
    WHEN cls IN ('AZ','BY','CX') AND dsi > 90 AND margin <= 54.47 THEN 'C'
    WHEN cls IN ('BZ','CY','CZ') AND dsi <= 90 AND margin > 54.47 AND doh <= 180 THEN 'B'
    WHEN cls IN ('BZ','CY','CZ') AND dsi <= 90 AND margin > 54.47 AND doh > 180 THEN 'C'
    WHEN cls IN ('BZ','CY','CZ') AND dsi > 90 AND margin <= 54.47 THEN 'D'
    WHEN cls IN ('AX','AY','BX') AND (dsi <= 90 OR margin > 54.47) THEN 'B'
    ELSE 'C' END AS priority,
  avg_sales, stock_cost, stock_qty,
  CASE WHEN allocated = 0 THEN 0.0
       WHEN avg_sales > 0 AND need >= allocated THEN need
       WHEN avg_sales > 0 THEN CASE WHEN box_qty IS NULL THEN NULL ELSE least(allocated, box_qty) END
       WHEN box_qty = 1 THEN 10.0
       ELSE box_qty END::DOUBLE AS recommended_qty,
  box_qty,
  CASE WHEN box_qty IS NULL OR box_qty = 0 THEN NULL WHEN allocated < box_qty THEN 0.0
       ELSE round_even(allocated / box_qty, 0) * box_qty END::DOUBLE AS available_qty,
  NOT coalesce(has_scores AND (
       (cls IN ('AX','AY','BX') AND dsi <= 90 AND margin > 54.47)
    OR (cls IN ('AX','AY','BX') AND dsi > 90 AND margin <= 54.47 AND (doh <= 180 OR doh > 180))
    OR (cls IN ('AZ','BY','CX') AND dsi <= 90 AND margin > 54.47)
    OR (cls IN ('AZ','BY','CX') AND dsi > 90 AND margin <= 54.47)
    OR (cls IN ('BZ','CY','CZ') AND dsi <= 90 AND margin > 54.47 AND (doh <= 180 OR doh > 180))
    OR (cls IN ('BZ','CY','CZ') AND dsi > 90 AND margin <= 54.47)), false) AS is_fallback, has_scores, has_offer
  FROM k),
num AS (SELECT *, row_number() OVER (PARTITION BY branch_id
          ORDER BY priority, is_fallback, code, sku, product_name, category, type)::INTEGER AS line_no FROM form),
rq AS (SELECT DISTINCT * FROM order_requests),
win AS (SELECT request_id, branch_id, trim(code) AS code, requested_qty, entered_at FROM rq
        QUALIFY row_number() OVER (PARTITION BY branch_id, trim(code) ORDER BY entered_at DESC, request_id DESC) = 1),
cur AS (SELECT * FROM win WHERE requested_qty IS NOT NULL),
fav AS (SELECT branch_id, code, max(available_qty) AS available_qty, true AS on_form FROM form GROUP BY ALL),
val AS (SELECT c.branch_id, c.code, c.request_id, c.requested_qty, c.entered_at, fav.available_qty,
          CASE WHEN fav.on_form IS NULL THEN 'not_on_form' WHEN fav.available_qty IS NULL THEN 'unknown'
               WHEN c.requested_qty <= fav.available_qty THEN 'ok' ELSE 'exceeds' END AS status
        FROM cur c LEFT JOIN fav USING (branch_id, code)),
firsts AS (SELECT branch_id, code, min(line_no) AS line_no FROM num GROUP BY ALL),
okr AS (SELECT v.branch_id, v.code, f.line_no, v.requested_qty FROM val v JOIN firsts f USING (branch_id, code)
        WHERE v.status = 'ok'),
app AS (SELECT n.branch_id, n.line_no, n.code, n.priority, n.stock_qty, n.stock_cost, o.requested_qty,
               n.stock_qty + coalesce(o.requested_qty, 0) AS updated_qty
        FROM num n LEFT JOIN okr o USING (branch_id, code, line_no))
SELECT * FROM app
