WITH e AS (SELECT regexp_replace(trim(code), '\.0$', '') AS code, abc, xyz,
                  CASE WHEN isnan(dsi) THEN NULL ELSE dsi END AS dsi,
                  CASE WHEN isnan(doh) THEN NULL ELSE doh END AS doh,
                  CASE WHEN isnan(margin) THEN NULL ELSE margin END AS margin
           FROM evaluation_scores)
SELECT code, any_value(abc) AS abc, any_value(xyz) AS xyz, any_value(dsi)::DOUBLE AS dsi,
       any_value(doh)::DOUBLE AS doh, any_value(margin)::DOUBLE AS margin
FROM e WHERE code IS NOT NULL GROUP BY code HAVING count(*) = 1
