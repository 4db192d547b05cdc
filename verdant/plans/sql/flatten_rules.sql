-- needs: valid_rule_documents
-- One row per rule: phase, position, defaults and day span.
WITH arrays AS (
  SELECT task_id, 1 AS phase, json_extract(doc, '$.skip_if[*]') AS items FROM valid_rule_documents
  UNION ALL SELECT task_id, 2, json_extract(doc, '$.skip_if_recent[*]') FROM valid_rule_documents
  UNION ALL SELECT task_id, 3, json_extract(doc, '$.require[*]') FROM valid_rule_documents
  UNION ALL SELECT task_id, 4, json_extract(doc, '$.defer_if_upcoming[*]') FROM valid_rule_documents
), positions AS (
  SELECT task_id, phase, items, unnest(range(len(items))) AS position FROM arrays WHERE len(items) > 0
), rules AS (
  SELECT task_id, phase, position, items[position + 1] AS e FROM positions
)
SELECT task_id, phase, CAST(position AS INTEGER) AS position,
       json_extract_string(e, '$.field') AS field,
       json_extract_string(e, '$.operator') AS operator,
       CAST(json_extract(e, '$.value') AS DOUBLE) AS value,
       coalesce(json_extract_string(e, '$.reason'),
                CASE phase WHEN 1 THEN 'Condition met: skip_if' WHEN 2 THEN 'Condition met: skip_if_recent'
                           WHEN 3 THEN 'require condition failed' ELSE 'Condition met: defer_if_upcoming' END) AS reason,
       CASE WHEN phase = 2 THEN CAST(greatest(1, ceil(coalesce(TRY_CAST(json_extract(e, '$.lookback_hours') AS DOUBLE), 24) / 24)) AS INTEGER)
            WHEN phase = 4 THEN CAST(greatest(1, ceil(coalesce(TRY_CAST(json_extract(e, '$.lookahead_hours') AS DOUBLE), 24) / 24)) AS INTEGER)
       END AS span_days
FROM rules
