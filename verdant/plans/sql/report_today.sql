-- needs: decision_star
-- Decisions of 2025-03-15 with the fallback reason text.
SELECT schedule_id, park_id, park_name, task_name, category, recommendation,
       coalesce(nullif(reason, ''), 'All weather conditions are favorable.') AS reason_shown
FROM decision_star WHERE schedule_date = DATE '2025-03-15'
