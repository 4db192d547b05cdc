-- Checkpoint lines whose site id or date does not parse, with the first problem.
WITH t AS (
  SELECT line_no, regexp_replace(park_id, '^{WS}+|{WS}+$', '', 'g') AS pid,
         regexp_replace(forecast_date, '^{WS}+|{WS}+$', '', 'g') AS day
  FROM daily_checkpoint
)
SELECT line_no,
       CASE WHEN NOT coalesce(regexp_matches(pid, '{INTEGER}') AND TRY_CAST(pid AS BIGINT) IS NOT NULL, false) THEN 'bad_park_id'
            ELSE 'bad_forecast_date' END AS reason
FROM t
WHERE NOT coalesce(regexp_matches(pid, '{INTEGER}') AND TRY_CAST(pid AS BIGINT) IS NOT NULL, false)
   OR NOT coalesce(regexp_matches(day, '{ISODATE}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL, false)
