WITH q AS (SELECT * FROM {{validate_requests}} WHERE status = 'ok' AND requested_qty > 0),
c AS (SELECT DISTINCT code, central_qty FROM {{central_allocation}}),
b AS (SELECT q.*, coalesce(c.central_qty, 0)::DOUBLE AS stock,
             coalesce(sum(requested_qty) OVER (PARTITION BY code ORDER BY entered_at, request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM q LEFT JOIN c USING (code))
SELECT branch_id, code, request_id, requested_qty, stock AS central_qty,
       least(requested_qty, greatest(stock - before, 0)) AS shipped_qty,
       requested_qty - least(requested_qty, greatest(stock - before, 0)) AS short_qty
FROM b
