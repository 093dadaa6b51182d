WITH b AS (SELECT DISTINCT branch_id FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL),
m AS (SELECT l.branch_id, h.year, h.month, coalesce(sum(h.cogs), 0) AS total
      FROM stock_history h JOIN locations l ON l.warehouse = h.warehouse AND l.kind = 'branch'
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY total DESC, year, month) AS rn FROM m)
SELECT b.branch_id, r.total::DECIMAL(18,2) AS peak_cogs, r.year::INTEGER AS peak_year,
       r.month::INTEGER AS peak_month
FROM b LEFT JOIN r ON r.branch_id = b.branch_id AND r.rn = 1
