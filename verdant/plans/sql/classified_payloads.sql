-- needs: payloads, known_sites
-- Each payload with the first reason it is rejected, null when accepted.
WITH p AS (
  SELECT *, hourly['time'] AS t0, hourly['time_end'] AS t1, hourly['interval'] AS step, hourly['variables'] AS vars
  FROM payloads
), axis AS (
  SELECT *, CASE WHEN step > 0 AND t1 - t0 > 0 AND (t1 - t0) % step = 0 THEN (t1 - t0) // step END AS n FROM p
)
SELECT payload_id, park_id, park_name, t0, step, vars, n,
  CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
       WHEN hourly IS NULL THEN 'no_hourly'
       WHEN n IS NULL THEN 'bad_axis'
       WHEN coalesce(len(vars) <> 4, true) THEN 'wrong_variable_count'
       WHEN coalesce(len(vars[1]) <> n, true) OR coalesce(len(vars[2]) <> n, true)
         OR coalesce(len(vars[3]) <> n, true) OR coalesce(len(vars[4]) <> n, true) THEN 'wrong_length'
       WHEN park_id NOT IN (SELECT park_id FROM known_sites) THEN 'unknown_site'
  END AS reason
FROM axis
