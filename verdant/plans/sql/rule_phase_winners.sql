-- needs: rule_candidates, known_daily
-- Per phase: the first firing rule of each known site-day and task, by position then offset.
SELECT c.* FROM rule_candidates c
JOIN known_daily d ON d.park_id = c.park_id AND d.forecast_date = c.schedule_date
QUALIFY row_number() OVER (PARTITION BY c.park_id, c.task_id, c.schedule_date, c.phase ORDER BY c.position, c.k) = 1
