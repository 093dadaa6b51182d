WITH s AS (SELECT DISTINCT ON (line_id) * FROM sale_records),
b AS (SELECT l.branch_id, regexp_replace(trim(s.code), '\.0$', '') AS code, s.quantity
      FROM s JOIN locations l ON l.warehouse = s.warehouse AND l.kind = 'branch'
      WHERE s.sale_date > (SELECT max(sale_date) FROM sale_records) - INTERVAL 90 DAY),
q AS (SELECT branch_id, code, sum(quantity) AS quantity FROM b
      WHERE code IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY quantity DESC, code) AS rank
      FROM q WHERE quantity > 0)
SELECT branch_id, rank::INTEGER AS rank, code, quantity::DOUBLE AS quantity FROM r WHERE rank <= 10
