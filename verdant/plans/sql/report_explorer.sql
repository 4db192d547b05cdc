-- needs: decision_star
-- Explorer rows from 2025-03-15 to 2025-03-30 in report order.
SELECT schedule_id, schedule_date, park_name AS park, task_name AS task, category, recommendation, reason,
       CAST(row_number() OVER (ORDER BY schedule_date, park_name, task_name, schedule_id) AS INTEGER) AS row_pos
FROM decision_star WHERE schedule_date BETWEEN DATE '2025-03-15' AND DATE '2025-03-30'
