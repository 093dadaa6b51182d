WITH r AS (SELECT DISTINCT * FROM order_requests),
w AS (SELECT branch_id, trim(code) AS code, request_id, requested_qty, entered_at FROM r
      QUALIFY row_number() OVER (PARTITION BY branch_id, trim(code)
                                 ORDER BY entered_at DESC, request_id DESC) = 1)
SELECT branch_id, code, request_id, requested_qty::DOUBLE AS requested_qty, entered_at
FROM w WHERE requested_qty IS NOT NULL
