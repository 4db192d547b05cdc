-- needs: typed_sites
-- Stored decisions joined to the typed sites and to the tasks (trimmed name and category).
SELECT s.schedule_id, s.park_id, s.task_id, s.schedule_date, s.recommendation, s.reason,
       p.name AS park_name, p.location AS district, p.park_type,
       regexp_replace(t.task_name, '^{WS}+|{WS}+$', '', 'g') AS task_name,
       regexp_replace(t.category, '^{WS}+|{WS}+$', '', 'g') AS category
FROM maintenance_schedule s
JOIN typed_sites p ON p.park_id = s.park_id
JOIN maintenance_tasks t ON t.task_id = s.task_id
