WITH f AS (SELECT code, sum(stock_qty) AS branch_qty, max(box_qty) AS box_qty FROM {{replenishment_forms}} GROUP BY code),
d AS (SELECT code, sum(avg_sales) AS demand FROM {{avg_monthly_sales}} GROUP BY code),
c AS (SELECT DISTINCT code, central_qty FROM {{central_allocation}}),
j AS (SELECT f.code, coalesce(demand, 0)::DOUBLE AS demand, branch_qty, coalesce(central_qty, 0)::DOUBLE AS central_qty, box_qty
      FROM f LEFT JOIN d USING (code) LEFT JOIN c USING (code)),
s AS (SELECT *, demand - branch_qty - central_qty AS short_qty FROM j)
SELECT code, demand, branch_qty, central_qty, short_qty, box_qty,
       CASE WHEN box_qty > 0 THEN ceil(short_qty / box_qty) * box_qty ELSE short_qty END AS buy_qty
FROM s WHERE short_qty > 0
