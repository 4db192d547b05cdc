-- needs: readings, daily_rollup, clean_daily, decisions
-- Rows and distinct sites at each stage of the run.
SELECT 'readings' AS stage, count(*) AS rows, count(DISTINCT park_id) AS sites FROM readings
UNION ALL SELECT 'daily', count(*), count(DISTINCT park_id) FROM daily_rollup
UNION ALL SELECT 'clean_daily', count(*), count(DISTINCT park_id) FROM clean_daily
UNION ALL SELECT 'decisions', count(*), count(DISTINCT park_id) FROM decisions
