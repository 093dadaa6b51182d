SELECT regexp_replace(trim(sku), '\.0$', '') AS sku,
       regexp_replace(trim(code), '\.0$', '') AS code,
       coalesce(in_transit, 0) - coalesce(reserved, 0) AS not_removed
FROM reserve_lines
WHERE system_balance > balance
