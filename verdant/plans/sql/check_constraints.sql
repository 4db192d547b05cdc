-- Declared constraint violations of the stored decision and task tables.
SELECT 'maintenance_schedule' AS table_name, 'not_null_park_id' AS check_name,
       count(*) FILTER (WHERE park_id IS NULL) AS violations FROM maintenance_schedule
UNION ALL SELECT 'maintenance_schedule', 'not_null_task_id', count(*) FILTER (WHERE task_id IS NULL) FROM maintenance_schedule
UNION ALL SELECT 'maintenance_schedule', 'not_null_schedule_date', count(*) FILTER (WHERE schedule_date IS NULL) FROM maintenance_schedule
UNION ALL SELECT 'maintenance_schedule', 'not_null_recommendation', count(*) FILTER (WHERE recommendation IS NULL) FROM maintenance_schedule
UNION ALL SELECT 'maintenance_schedule', 'unique_key', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM maintenance_schedule
  WHERE park_id IS NOT NULL AND task_id IS NOT NULL AND schedule_date IS NOT NULL
  GROUP BY park_id, task_id, schedule_date)
UNION ALL SELECT 'maintenance_schedule', 'status_domain',
       count(*) FILTER (WHERE recommendation IS NOT NULL AND recommendation NOT IN ('recommended', 'deferred', 'skipped'))
FROM maintenance_schedule
UNION ALL SELECT 'maintenance_tasks', 'not_null_task_name', count(*) FILTER (WHERE task_name IS NULL) FROM maintenance_tasks
UNION ALL SELECT 'maintenance_tasks', 'not_null_category', count(*) FILTER (WHERE category IS NULL) FROM maintenance_tasks
UNION ALL SELECT 'maintenance_tasks', 'not_null_weather_constraints', count(*) FILTER (WHERE weather_constraints IS NULL) FROM maintenance_tasks
UNION ALL SELECT 'maintenance_tasks', 'unique_task_name', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM maintenance_tasks WHERE task_name IS NOT NULL
  GROUP BY regexp_replace(task_name, '^{WS}+|{WS}+$', '', 'g'))
