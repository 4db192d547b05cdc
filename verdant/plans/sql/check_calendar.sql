-- needs: clean_daily, known_sites
-- Expected against actual days per known site from 2025-02-24 to 2025-04-13, with the missing dates.
WITH r AS (
  SELECT park_id, forecast_date FROM clean_daily
  WHERE forecast_date BETWEEN DATE '2025-02-24' AND DATE '2025-04-13' AND park_id IN (SELECT park_id FROM known_sites)
), cal AS (
  SELECT CAST(d AS DATE) AS d FROM range(TIMESTAMP '2025-02-24', TIMESTAMP '2025-04-14', INTERVAL 1 DAY) t(d)
), s AS (SELECT DISTINCT park_id FROM r)
SELECT s.park_id, CAST(49 AS INTEGER) AS expected_days,
       CAST(count(r.forecast_date) AS INTEGER) AS actual_days,
       coalesce(list(cal.d ORDER BY cal.d) FILTER (WHERE r.forecast_date IS NULL), []::DATE[]) AS missing_dates
FROM s CROSS JOIN cal LEFT JOIN r ON r.park_id = s.park_id AND r.forecast_date = cal.d
GROUP BY s.park_id
