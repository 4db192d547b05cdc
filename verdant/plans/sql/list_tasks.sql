-- needs: typed_tasks
-- Tasks without rule documents ordered by name, then id.
SELECT task_id, task_name, category, description, frequency_days,
       CAST(row_number() OVER (ORDER BY task_name, task_id) AS INTEGER) AS row_pos
FROM typed_tasks
