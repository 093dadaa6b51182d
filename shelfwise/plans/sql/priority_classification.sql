WITH e AS (
  SELECT regexp_replace(trim(code), '\.0$', '') AS code, abc, xyz,
         CASE WHEN isnan(dsi) THEN NULL ELSE dsi END AS dsi,
         CASE WHEN isnan(doh) THEN NULL ELSE doh END AS doh,
         CASE WHEN isnan(margin) THEN NULL ELSE margin END AS margin
  FROM evaluation_scores WHERE code IS NOT NULL),
one AS (SELECT code FROM e GROUP BY code HAVING count(*) = 1),
s AS (SELECT e.*, abc || xyz AS cls FROM e JOIN one USING (code))
SELECT code, cls AS abc_xyz,
  CASE
    WHEN cls IN ('AX','AY','BX') AND dsi <= 90 AND margin > 54.47 THEN 'A'
    WHEN cls IN ('AX','AY','BX') AND dsi > 90 AND margin <= 54.47 AND doh <= 180 THEN 'B'
    WHEN cls IN ('AX','AY','BX') AND dsi > 90 AND margin <= 54.47 AND doh > 180 THEN 'C'
    WHEN cls IN ('AZ','BY','CX') AND dsi <= 90 AND margin > 54.47 THEN 'B'
    WHEN cls IN ('AZ','BY','CX') AND dsi > 90 AND margin <= 54.47 THEN 'C'
    WHEN cls IN ('BZ','CY','CZ') AND dsi <= 90 AND margin > 54.47 AND doh <= 180 THEN 'B'
    WHEN cls IN ('BZ','CY','CZ') AND dsi <= 90 AND margin > 54.47 AND doh > 180 THEN 'C'
    WHEN cls IN ('BZ','CY','CZ') AND dsi > 90 AND margin <= 54.47 THEN 'D'
    WHEN cls IN ('AX','AY','BX') AND (dsi <= 90 OR margin > 54.47) THEN 'B'
    ELSE 'C' END AS priority,
  NOT coalesce(
    (cls IN ('AX','AY','BX') AND dsi <= 90 AND margin > 54.47)
    OR (cls IN ('AX','AY','BX') AND dsi > 90 AND margin <= 54.47 AND (doh <= 180 OR doh > 180))
    OR (cls IN ('AZ','BY','CX') AND dsi <= 90 AND margin > 54.47)
    OR (cls IN ('AZ','BY','CX') AND dsi > 90 AND margin <= 54.47)
    OR (cls IN ('BZ','CY','CZ') AND dsi <= 90 AND margin > 54.47 AND (doh <= 180 OR doh > 180))
    OR (cls IN ('BZ','CY','CZ') AND dsi > 90 AND margin <= 54.47), false) AS is_fallback
FROM s
