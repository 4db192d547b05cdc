-- needs: readings
-- Per site and local day: readings, distinct hours and the length of the local day.
SELECT park_id, d AS forecast_date, count(*) AS readings, CAST(count(DISTINCT reading_ts) AS INTEGER) AS distinct_hours,
       CAST(date_diff('hour', CAST(d AS TIMESTAMP) AT TIME ZONE 'America/New_York',
                      CAST(d + 1 AS TIMESTAMP) AT TIME ZONE 'America/New_York') AS INTEGER) AS expected_hours
FROM (SELECT park_id, reading_ts, CAST(reading_ts AT TIME ZONE 'America/New_York' AS DATE) AS d FROM readings
      WHERE park_id IS NOT NULL AND reading_ts IS NOT NULL)
GROUP BY park_id, d
