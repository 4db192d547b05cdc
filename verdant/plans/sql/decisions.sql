-- needs: known_daily, winning_rules
-- One decision per known site-day and task.
SELECT d.park_id, t.task_id, d.forecast_date AS schedule_date,
       CASE WHEN w.phase IS NULL THEN 'recommended' WHEN w.phase = 4 THEN 'deferred' ELSE 'skipped' END AS recommendation,
       CASE WHEN w.phase IS NULL THEN 'All weather conditions are favorable.'
            WHEN w.phase = 1 THEN w.reason
            WHEN w.phase = 2 THEN '(Past ' || w.k || 'd) ' || w.reason
            WHEN w.phase = 3 THEN 'Requirement not met: ' || w.reason
            ELSE '(In ' || w.k || 'd) ' || w.reason END AS reason,
       coalesce(w.phase, 5) AS phase, w.position,
       CASE WHEN w.phase = 2 THEN -w.k WHEN w.phase = 4 THEN w.k WHEN w.phase IN (1, 3) THEN 0 END AS offset_days,
       w.field AS rule_field, w.observed
FROM known_daily d CROSS JOIN maintenance_tasks t
LEFT JOIN winning_rules w
  ON w.park_id = d.park_id AND w.task_id = t.task_id AND w.schedule_date = d.forecast_date
