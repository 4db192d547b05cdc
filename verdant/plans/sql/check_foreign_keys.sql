-- needs: clean_daily, known_sites
-- Distinct ids that daily rows and stored decisions reference but parents lack.
SELECT DISTINCT 'daily_site' AS relation, CAST(1 AS INTEGER) AS check_order, CAST(park_id AS BIGINT) AS missing_id
FROM clean_daily WHERE park_id IS NOT NULL AND park_id NOT IN (SELECT park_id FROM known_sites)
UNION ALL
SELECT DISTINCT 'schedule_site', 2, park_id FROM maintenance_schedule
WHERE park_id IS NOT NULL AND park_id NOT IN (SELECT park_id FROM known_sites)
UNION ALL
SELECT DISTINCT 'schedule_task', 3, task_id FROM maintenance_schedule
WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM maintenance_tasks WHERE task_id IS NOT NULL)
