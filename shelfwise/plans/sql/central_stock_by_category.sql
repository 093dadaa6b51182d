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
x AS (SELECT category, quantity - n AS quantity,
   CASE WHEN n = 0 THEN cogs WHEN quantity = 0 THEN NULL
        ELSE cogs - ((((n::BIGINT * cogs * 100)::HUGEINT) // (quantity::HUGEINT) + CASE WHEN 2 * abs(((n::BIGINT * cogs * 100)::HUGEINT) % (quantity::HUGEINT)) > abs(quantity::HUGEINT) OR (2 * abs(((n::BIGINT * cogs * 100)::HUGEINT) % (quantity::HUGEINT)) = abs(quantity::HUGEINT) AND (((n::BIGINT * cogs * 100)::HUGEINT) // (quantity::HUGEINT)) % 2 <> 0) THEN sign((n::BIGINT * cogs * 100)::HUGEINT) * sign(quantity::HUGEINT) ELSE 0 END))::DECIMAL(38,0) / 100 END AS cogs, n FROM audit)
SELECT category, count(*)::BIGINT AS lines, sum(quantity) AS quantity, coalesce(sum(cogs), 0)::DECIMAL(18,2) AS cogs,
       sum(n)::DOUBLE AS held_back FROM x GROUP BY category
