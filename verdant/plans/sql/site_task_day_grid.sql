-- needs: known_daily
-- Every known site-day paired with every task.
SELECT d.park_id, d.forecast_date AS schedule_date, t.task_id
FROM known_daily d CROSS JOIN maintenance_tasks t
