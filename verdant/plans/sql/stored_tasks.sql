-- The task table after upserting every task on its trimmed name in id order.
WITH t AS (
  SELECT task_id, regexp_replace(task_name, '^{WS}+|{WS}+$', '', 'g') AS task_name,
         regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') AS category,
         regexp_replace(description, '^{WS}+|{WS}+$', '', 'g') AS description,
         CASE WHEN regexp_matches(regexp_replace(frequency_days, '^{WS}+|{WS}+$', '', 'g'), '{DECIMAL}')
              THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(frequency_days, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE)) AS INTEGER) END
           AS frequency_days,
         weather_constraints
  FROM maintenance_tasks
)
SELECT min(task_id) AS task_id, task_name, arg_max_null(category, task_id) AS category,
       arg_max_null(description, task_id) AS description, arg_max_null(frequency_days, task_id) AS frequency_days,
       arg_max_null(weather_constraints, task_id) AS weather_constraints
FROM t GROUP BY task_name
