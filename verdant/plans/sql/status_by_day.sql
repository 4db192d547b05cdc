-- needs: decision_star
-- Date by status counts from 2025-03-15 to 2025-03-30.
SELECT schedule_date, count(*) FILTER (WHERE recommendation = 'recommended') AS recommended,
       count(*) FILTER (WHERE recommendation = 'deferred') AS deferred,
       count(*) FILTER (WHERE recommendation = 'skipped') AS skipped
FROM decision_star WHERE schedule_date BETWEEN DATE '2025-03-15' AND DATE '2025-03-30'
GROUP BY schedule_date
