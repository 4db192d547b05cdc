-- needs: overview_star
-- Task name by status counts in the overview window.
SELECT task_name, count(*) FILTER (WHERE recommendation = 'recommended') AS recommended,
       count(*) FILTER (WHERE recommendation = 'deferred') AS deferred,
       count(*) FILTER (WHERE recommendation = 'skipped') AS skipped
FROM overview_star GROUP BY task_name
