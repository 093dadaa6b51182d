WITH b AS (SELECT DISTINCT branch_id FROM locations WHERE kind = 'branch' AND branch_id IS NOT NULL),
m AS (SELECT l.branch_id, r.rule_pos, r.min_value FROM locations l
      JOIN capacity_rules r ON strpos(l.warehouse, r.pattern) > 0
      WHERE l.kind = 'branch'),
f AS (SELECT branch_id, min(rule_pos) AS rule_pos, arg_min(min_value, rule_pos) AS min_value
      FROM m GROUP BY branch_id)
SELECT b.branch_id, f.rule_pos::INTEGER AS rule_pos, f.min_value::DECIMAL(18,2) AS min_value
FROM b LEFT JOIN f USING (branch_id)
