-- needs: typed_sites
-- Labelled row counts of the four stored tables.
SELECT 'park' AS table_name, count(*) AS row_count FROM typed_sites
UNION ALL SELECT 'maintenance_task', count(*) FROM maintenance_tasks
UNION ALL SELECT 'weather_forecast', count(*) FROM weather_forecast
UNION ALL SELECT 'maintenance_schedule', count(*) FROM maintenance_schedule
