-- needs: known_daily, decisions
-- Expected stored counts after the keyed load: retained rows plus batch rows.
WITH wf AS (
  SELECT (SELECT count(*) FROM weather_forecast w WHERE NOT EXISTS (
            SELECT 1 FROM known_daily k WHERE k.park_id = w.park_id AND k.forecast_date = w.forecast_date)) AS retained,
         (SELECT count(*) FROM known_daily) AS batch
), ms AS (
  SELECT (SELECT count(*) FROM maintenance_schedule m WHERE NOT EXISTS (
            SELECT 1 FROM decisions d WHERE d.park_id = m.park_id AND d.task_id = m.task_id
                                        AND d.schedule_date = m.schedule_date)) AS retained,
         (SELECT count(*) FROM decisions) AS batch
)
SELECT 'weather_forecast' AS table_name, retained, batch, retained + batch AS expected FROM wf
UNION ALL SELECT 'maintenance_schedule', retained, batch, retained + batch FROM ms
