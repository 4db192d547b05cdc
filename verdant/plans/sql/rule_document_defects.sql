-- First defect of each task's rule document; null when the document is valid.
SELECT task_id, regexp_replace(task_name, '^{WS}+|{WS}+$', '', 'g') AS task_name,
       CASE WHEN weather_constraints IS NULL OR regexp_replace(weather_constraints, '^{WS}+|{WS}+$', '', 'g') = '' THEN 'empty'
            WHEN NOT json_valid(weather_constraints) THEN 'not_json'
            WHEN json_type(weather_constraints) <> 'OBJECT' THEN 'not_object'
            WHEN NOT ({KINDS_OK}) THEN 'bad_rule' END AS defect
FROM maintenance_tasks
