-- needs: filled_daily
-- Per metric: filled values strictly below and above the valid range.
SELECT 'soil_temperature_0cm' AS metric, count(*) FILTER (WHERE soil_temperature_0cm < -10) AS below_count,
       count(*) FILTER (WHERE soil_temperature_0cm > 130) AS above_count FROM filled_daily
UNION ALL SELECT 'soil_moisture_0_to_1cm', count(*) FILTER (WHERE soil_moisture_0_to_1cm < 0),
       count(*) FILTER (WHERE soil_moisture_0_to_1cm > 1) FROM filled_daily
UNION ALL SELECT 'evapotranspiration', count(*) FILTER (WHERE evapotranspiration < 0),
       count(*) FILTER (WHERE evapotranspiration > 1.5) FROM filled_daily
UNION ALL SELECT 'precipitation', count(*) FILTER (WHERE precipitation < 0),
       count(*) FILTER (WHERE precipitation > 15) FROM filled_daily
