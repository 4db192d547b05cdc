-- needs: rule_hits, known_daily
-- Every firing (rule, day offset) for each known site-day and task.
SELECT park_id, task_id, forecast_date AS schedule_date, phase, position, 0 AS k, reason, field, observed
FROM rule_hits WHERE phase = 1 AND holds
UNION ALL
SELECT park_id, task_id, forecast_date, phase, position, 0, reason, field, observed
FROM rule_hits WHERE phase = 3 AND NOT holds
UNION ALL
SELECT h.park_id, h.task_id, CAST(h.forecast_date + CAST(s.k AS INTEGER) AS DATE), h.phase, h.position, s.k, h.reason, h.field, h.observed
FROM rule_hits h, LATERAL (SELECT unnest(range(1, h.span_days + 1)) AS k) s
WHERE h.phase = 2 AND h.holds
UNION ALL
SELECT h.park_id, h.task_id, CAST(h.forecast_date - CAST(s.k AS INTEGER) AS DATE), h.phase, h.position, s.k, h.reason, h.field, h.observed
FROM rule_hits h, LATERAL (SELECT unnest(range(1, h.span_days + 1)) AS k) s
WHERE h.phase = 4 AND h.holds
