WITH r AS (SELECT * FROM {{branch_stock_rows}} WHERE sku IS NOT NULL AND product_name IS NOT NULL AND type IS NOT NULL),
i AS (SELECT DISTINCT branch_id, code, sku, product_name, category, type FROM r),
m AS (SELECT branch_id, warehouse, member_pos FROM locations WHERE kind = 'branch')
SELECT i.branch_id, m.warehouse, m.member_pos::INTEGER AS member_pos, i.code, i.sku, i.product_name, i.category, i.type,
       coalesce(sum(r.quantity), 0)::DOUBLE AS stock_qty, coalesce(sum(r.cogs), 0)::DECIMAL(18,2) AS stock_cost
FROM i JOIN m USING (branch_id)
LEFT JOIN r ON r.branch_id = i.branch_id AND r.warehouse = m.warehouse AND NOT r.is_central AND r.code = i.code AND r.sku = i.sku
     AND r.product_name = i.product_name AND r.category = i.category AND r.type = i.type
GROUP BY ALL
