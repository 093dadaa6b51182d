WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
b AS (SELECT l.branch_id, regexp_replace(trim(s.code), '\.0$', '') AS code, s.sale_date,
             s.quantity, s.cogs
      FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch'),
m AS (SELECT branch_id, code, year(sale_date) y, month(sale_date) mo,
             coalesce(sum(quantity), 0) AS q, coalesce(sum(cogs), 0) AS c
      FROM b WHERE code IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT branch_id, code, count(*)::INTEGER AS months,
       round_even(sum(q) / count(*), 0)::DOUBLE AS avg_sales,
       ((((sum(c) * 100)::HUGEINT) // (count(*)::HUGEINT) + CASE WHEN 2 * abs(((sum(c) * 100)::HUGEINT) % (count(*)::HUGEINT)) > abs(count(*)::HUGEINT) OR (2 * abs(((sum(c) * 100)::HUGEINT) % (count(*)::HUGEINT)) = abs(count(*)::HUGEINT) AND (((sum(c) * 100)::HUGEINT) // (count(*)::HUGEINT)) % 2 <> 0) THEN sign((sum(c) * 100)::HUGEINT) * sign(count(*)::HUGEINT) ELSE 0 END) / 100)::DECIMAL(18,2) AS avg_cogs
FROM m GROUP BY branch_id, code
