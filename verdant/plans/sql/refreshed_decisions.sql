-- needs: decisions, clean_daily, flatten_rules
-- Decisions over the merged daily table within the look-ahead before to the look-back after a revised day.
WITH spans AS (
  SELECT coalesce(max(span_days) FILTER (WHERE phase = 4), 0) AS a,
         coalesce(max(span_days) FILTER (WHERE phase = 2), 0) AS b FROM flatten_rules
)
SELECT d.park_id, d.task_id, d.schedule_date, d.recommendation, d.reason
FROM decisions d, spans
WHERE EXISTS (SELECT 1 FROM clean_daily c WHERE c.park_id = d.park_id
              AND d.schedule_date BETWEEN c.forecast_date - spans.a AND c.forecast_date + spans.b)
