-- needs: rule_document_defects
-- Typed tasks; a malformed rule document becomes an empty rule set.
SELECT t.task_id,
       regexp_replace(t.task_name, '^{WS}+|{WS}+$', '', 'g') AS task_name,
       regexp_replace(t.category, '^{WS}+|{WS}+$', '', 'g') AS category,
       regexp_replace(t.description, '^{WS}+|{WS}+$', '', 'g') AS description,
       CASE WHEN regexp_matches(regexp_replace(t.frequency_days, '^{WS}+|{WS}+$', '', 'g'), '{DECIMAL}')
            THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(t.frequency_days, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS frequency_days,
       CASE WHEN d.defect IS NULL THEN t.weather_constraints
            ELSE '{"skip_if": [], "skip_if_recent": [], "defer_if_upcoming": [], "require": []}' END AS weather_constraints,
       d.defect IS NULL AS rules_valid
FROM maintenance_tasks t JOIN rule_document_defects d ON d.task_id = t.task_id
