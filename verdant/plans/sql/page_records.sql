-- needs: report_explorer
-- Third page (rows 31 to 45) of deferred explorer rows sorted by reason, then id.
SELECT schedule_id, schedule_date, park, task, category, recommendation, reason, CAST(r - 30 AS INTEGER) AS page_pos
FROM (SELECT *, row_number() OVER (ORDER BY reason ASC NULLS FIRST, schedule_id) AS r
      FROM report_explorer WHERE recommendation = 'deferred')
WHERE r BETWEEN 31 AND 45
