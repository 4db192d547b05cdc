-- needs: daily_rollup
-- Rollup rows without the median fill.
SELECT * FROM daily_rollup
