-- needs: decision_star
-- Decisions from 2025-03-08 to 2025-03-22 with details and report position.
SELECT schedule_id, schedule_date, park_id, park_name, district, park_type, task_id, task_name, category,
       recommendation, reason,
       CAST(row_number() OVER (ORDER BY schedule_date, park_name, task_name, schedule_id) AS INTEGER) AS row_pos
FROM decision_star WHERE schedule_date BETWEEN DATE '2025-03-08' AND DATE '2025-03-22'
