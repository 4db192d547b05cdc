-- Total and exact per-status counts of the stored decision table.
SELECT count(*) AS total, count(*) FILTER (WHERE recommendation = 'recommended') AS recommended,
       count(*) FILTER (WHERE recommendation = 'deferred') AS deferred,
       count(*) FILTER (WHERE recommendation = 'skipped') AS skipped
FROM maintenance_schedule
