WITH e AS (
  SELECT regexp_replace(trim(code), '\.0$', '') AS code, abc, xyz,
         CASE WHEN isnan(dsi) THEN NULL ELSE dsi END AS dsi,
         CASE WHEN isnan(doh) THEN NULL ELSE doh END AS doh,
         CASE WHEN isnan(margin) THEN NULL ELSE margin END AS margin
  FROM evaluation_scores WHERE code IS NOT NULL),
one AS (SELECT code FROM e GROUP BY code HAVING count(*) = 1),
s AS (SELECT e.*, abc || xyz AS cls FROM e JOIN one USING (code)),
lim AS (SELECT d.v AS dsi_limit, h.v AS doh_limit, m.v AS margin_limit
        FROM (SELECT unnest([60.0, 90.0, 120.0]) AS v) d,
             (SELECT unnest([120.0, 180.0, 240.0]) AS v) h,
             (SELECT unnest([50.0, 54.47, 60.0]) AS v) m),
c AS (SELECT lim.*, CASE
    WHEN cls IN ('AX','AY','BX') AND dsi <= dsi_limit AND margin > margin_limit THEN 'A'
    WHEN cls IN ('AX','AY','BX') AND dsi > dsi_limit AND margin <= margin_limit AND doh <= doh_limit THEN 'B'
    WHEN cls IN ('AX','AY','BX') AND dsi > dsi_limit AND margin <= margin_limit AND doh > doh_limit THEN 'C'
    WHEN cls IN ('AZ','BY','CX') AND dsi <= dsi_limit AND margin > margin_limit THEN 'B'
    WHEN cls IN ('AZ','BY','CX') AND dsi > dsi_limit AND margin <= margin_limit THEN 'C'
    WHEN cls IN ('BZ','CY','CZ') AND dsi <= dsi_limit AND margin > margin_limit AND doh <= doh_limit THEN 'B'
    WHEN cls IN ('BZ','CY','CZ') AND dsi <= dsi_limit AND margin > margin_limit AND doh > doh_limit THEN 'C'
    WHEN cls IN ('BZ','CY','CZ') AND dsi > dsi_limit AND margin <= margin_limit THEN 'D'
    WHEN cls IN ('AX','AY','BX') AND (dsi <= dsi_limit OR margin > margin_limit) THEN 'B'
    ELSE 'C' END AS priority,
  NOT coalesce(
    (cls IN ('AX','AY','BX') AND dsi <= dsi_limit AND margin > margin_limit)
    OR (cls IN ('AX','AY','BX') AND dsi > dsi_limit AND margin <= margin_limit AND (doh <= doh_limit OR doh > doh_limit))
    OR (cls IN ('AZ','BY','CX') AND dsi <= dsi_limit AND margin > margin_limit)
    OR (cls IN ('AZ','BY','CX') AND dsi > dsi_limit AND margin <= margin_limit)
    OR (cls IN ('BZ','CY','CZ') AND dsi <= dsi_limit AND margin > margin_limit AND (doh <= doh_limit OR doh > doh_limit))
    OR (cls IN ('BZ','CY','CZ') AND dsi > dsi_limit AND margin <= margin_limit), false) AS is_fallback
  FROM s CROSS JOIN lim),
p AS (SELECT unnest(['A', 'B', 'C', 'D']) AS priority),
g AS (SELECT dsi_limit, doh_limit, margin_limit, priority, count(*) AS products,
             count(*) FILTER (WHERE is_fallback) AS fallback FROM c GROUP BY ALL)
SELECT lim.dsi_limit::DOUBLE AS dsi_limit, lim.doh_limit::DOUBLE AS doh_limit,
       lim.margin_limit::DOUBLE AS margin_limit, p.priority,
       coalesce(g.products, 0)::BIGINT AS products, coalesce(g.fallback, 0)::BIGINT AS fallback
FROM lim CROSS JOIN p LEFT JOIN g ON g.dsi_limit = lim.dsi_limit AND g.doh_limit = lim.doh_limit
     AND g.margin_limit = lim.margin_limit AND g.priority = p.priority
