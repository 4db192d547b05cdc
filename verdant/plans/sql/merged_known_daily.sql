-- needs: clean_daily, known_sites
-- The stored daily table with the run's daily rows replacing theirs, for known sites.
SELECT * FROM (
  SELECT park_id, forecast_date, soil_temperature_0cm, soil_moisture_0_to_1cm, evapotranspiration, precipitation
  FROM weather_forecast w
  WHERE NOT EXISTS (SELECT 1 FROM clean_daily c WHERE c.park_id = w.park_id AND c.forecast_date = w.forecast_date)
  UNION ALL
  SELECT park_id, forecast_date, soil_temperature_0cm, soil_moisture_0_to_1cm, evapotranspiration, precipitation
  FROM clean_daily
) WHERE park_id IN (SELECT park_id FROM known_sites)
