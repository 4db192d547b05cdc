-- needs: overview_star
-- Count and share of each status in the overview window.
WITH c AS (SELECT count(*) FILTER (WHERE recommendation = 'recommended') AS r,
                  count(*) FILTER (WHERE recommendation = 'deferred') AS d,
                  count(*) FILTER (WHERE recommendation = 'skipped') AS s FROM overview_star)
SELECT 'recommended' AS status, r AS n, CASE WHEN r + d + s > 0 THEN r / (r + d + s) END AS share FROM c
UNION ALL SELECT 'deferred', d, CASE WHEN r + d + s > 0 THEN d / (r + d + s) END FROM c
UNION ALL SELECT 'skipped', s, CASE WHEN r + d + s > 0 THEN s / (r + d + s) END FROM c
