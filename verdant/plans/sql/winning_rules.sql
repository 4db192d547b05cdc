-- needs: rule_candidates
-- The first candidate by (phase, position, offset) of each site, task and day.
SELECT * FROM rule_candidates
QUALIFY row_number() OVER (PARTITION BY park_id, task_id, schedule_date ORDER BY phase, position, k) = 1
