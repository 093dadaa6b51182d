WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
t AS (SELECT warehouse, count(*) AS lines, coalesce(sum(quantity), 0) AS quantity,
             coalesce(sum(cogs), 0) AS cogs
      FROM s WHERE warehouse IS NOT NULL GROUP BY warehouse),
r AS (SELECT * FROM t WHERE warehouse NOT IN (SELECT warehouse FROM locations WHERE kind = 'central')),
tot AS (SELECT sum(cogs) AS d FROM r),
sh AS (SELECT r.*, CASE WHEN tot.d = 0 THEN NULL
            ELSE ((((cogs * 10000)::HUGEINT) // ((tot.d * 100)::HUGEINT) + CASE WHEN 2 * abs(((cogs * 10000)::HUGEINT) % ((tot.d * 100)::HUGEINT)) > abs((tot.d * 100)::HUGEINT) OR (2 * abs(((cogs * 10000)::HUGEINT) % ((tot.d * 100)::HUGEINT)) = abs((tot.d * 100)::HUGEINT) AND (((cogs * 10000)::HUGEINT) // ((tot.d * 100)::HUGEINT)) % 2 <> 0) THEN sign((cogs * 10000)::HUGEINT) * sign((tot.d * 100)::HUGEINT) ELSE 0 END) / 100)::DOUBLE END AS share
       FROM r, tot)
SELECT warehouse, lines::BIGINT AS lines, quantity::DOUBLE AS quantity, cogs::DECIMAL(18,2) AS cogs, share
FROM sh WHERE warehouse NOT IN (SELECT warehouse FROM locations WHERE kind IN ('branch', 'central'))
