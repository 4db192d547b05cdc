-- needs: typed_sites, clean_daily
-- Sites matched to daily-row ids by trimmed name; the rest numbered after the largest id.
WITH lookup AS (
  SELECT DISTINCT park_id AS recovered_id, regexp_replace(park_name, '^{WS}+|{WS}+$', '', 'g') AS name FROM clean_daily
), unmatched AS (
  SELECT park_id, name FROM typed_sites s WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.name = s.name)
)
SELECT s.park_id, s.name, CAST(l.recovered_id AS BIGINT) AS recovered_id, true AS matched
FROM typed_sites s JOIN lookup l ON l.name = s.name
UNION ALL
SELECT park_id, name, CAST((SELECT coalesce(max(recovered_id), 0) FROM lookup) + row_number() OVER (ORDER BY park_id) AS BIGINT),
       false
FROM unmatched
