WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
t AS (SELECT warehouse, coalesce(sum(cogs), 0) AS cogs FROM s
      WHERE warehouse IS NOT NULL GROUP BY warehouse),
r AS (SELECT * FROM t WHERE warehouse NOT IN (SELECT warehouse FROM locations WHERE kind = 'central')),
sh AS (SELECT warehouse, CASE WHEN (SELECT sum(cogs) FROM r) = 0 THEN NULL
            ELSE ((((cogs * 10000)::HUGEINT) // (((SELECT sum(cogs) FROM r) * 100)::HUGEINT) + CASE WHEN 2 * abs(((cogs * 10000)::HUGEINT) % (((SELECT sum(cogs) FROM r) * 100)::HUGEINT)) > abs(((SELECT sum(cogs) FROM r) * 100)::HUGEINT) OR (2 * abs(((cogs * 10000)::HUGEINT) % (((SELECT sum(cogs) FROM r) * 100)::HUGEINT)) = abs(((SELECT sum(cogs) FROM r) * 100)::HUGEINT) AND (((cogs * 10000)::HUGEINT) // (((SELECT sum(cogs) FROM r) * 100)::HUGEINT)) % 2 <> 0) THEN sign((cogs * 10000)::HUGEINT) * sign(((SELECT sum(cogs) FROM r) * 100)::HUGEINT) ELSE 0 END) / 100)::DOUBLE END AS share FROM r),
b AS (SELECT DISTINCT branch_id FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL),
m AS (SELECT l.branch_id, l.warehouse, sh.share FROM locations l JOIN sh ON sh.warehouse = l.warehouse
      WHERE l.kind = 'branch'),
f AS (SELECT branch_id, arg_min(warehouse, warehouse) AS w, arg_min(share, warehouse) AS share
      FROM m GROUP BY branch_id)
SELECT b.branch_id, f.w AS share_warehouse, coalesce(f.share, 0)::DOUBLE AS share
FROM b LEFT JOIN f USING (branch_id)
