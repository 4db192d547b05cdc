-- needs: filled_daily
-- Filled rows clamped to the valid range of each metric.
SELECT park_id, park_name, forecast_date,
       CASE WHEN soil_temperature_0cm < -10 THEN -10.0 WHEN soil_temperature_0cm > 130 THEN 130.0 ELSE soil_temperature_0cm END AS soil_temperature_0cm,
       CASE WHEN soil_moisture_0_to_1cm < 0 THEN 0.0 WHEN soil_moisture_0_to_1cm > 1 THEN 1.0 ELSE soil_moisture_0_to_1cm END AS soil_moisture_0_to_1cm,
       CASE WHEN evapotranspiration < 0 THEN 0.0 WHEN evapotranspiration > 1.5 THEN 1.5 ELSE evapotranspiration END AS evapotranspiration,
       CASE WHEN precipitation < 0 THEN 0.0 WHEN precipitation > 15 THEN 15.0 ELSE precipitation END AS precipitation
FROM filled_daily
