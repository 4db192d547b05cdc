-- Tasks whose rule document is one strict JSON object with well-formed rule arrays.
SELECT task_id, trim(weather_constraints) AS doc FROM maintenance_tasks
WHERE weather_constraints IS NOT NULL
  AND json_valid(weather_constraints)
  AND json_type(weather_constraints) = 'OBJECT'
  AND {KINDS_OK}
