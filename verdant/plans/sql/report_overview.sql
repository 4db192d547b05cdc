-- needs: overview_star, site_counts
-- Overall, per-task and per-site status counts of the overview window.
SELECT 'all' AS block, 'all' AS label, CAST(NULL AS VARCHAR) AS site_name, count(*) AS total,
       count(*) FILTER (WHERE recommendation = 'recommended') AS recommended,
       count(*) FILTER (WHERE recommendation = 'deferred') AS deferred,
       count(*) FILTER (WHERE recommendation = 'skipped') AS skipped
FROM overview_star
UNION ALL
SELECT 'task', task_name, NULL, count(*), count(*) FILTER (WHERE recommendation = 'recommended'),
       count(*) FILTER (WHERE recommendation = 'deferred'), count(*) FILTER (WHERE recommendation = 'skipped')
FROM overview_star GROUP BY task_name
UNION ALL
SELECT 'site', CAST(park_id AS VARCHAR), name, total, recommended, deferred, skipped FROM site_counts
