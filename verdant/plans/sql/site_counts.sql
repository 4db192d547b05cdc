-- needs: overview_star, typed_sites
-- Every typed site with its decision counts in the overview window.
SELECT p.*, coalesce(c.total, 0) AS total, coalesce(c.recommended, 0) AS recommended,
       coalesce(c.deferred, 0) AS deferred, coalesce(c.skipped, 0) AS skipped
FROM typed_sites p LEFT JOIN (
  SELECT park_id, count(*) AS total, count(*) FILTER (WHERE recommendation = 'recommended') AS recommended,
         count(*) FILTER (WHERE recommendation = 'deferred') AS deferred,
         count(*) FILTER (WHERE recommendation = 'skipped') AS skipped
  FROM overview_star GROUP BY park_id) c ON c.park_id = p.park_id
