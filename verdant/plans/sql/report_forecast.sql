-- needs: daily_with_site
-- Site 1's daily series in long form beside the chart guide values.
SELECT park_id, park_name, forecast_date, 'soil_temperature_0cm' AS metric, soil_temperature_0cm AS value,
       [41.0]::DOUBLE[] AS guides FROM daily_with_site WHERE park_id = 1
UNION ALL SELECT park_id, park_name, forecast_date, 'soil_moisture_0_to_1cm', soil_moisture_0_to_1cm,
       [0.25, 0.40]::DOUBLE[] FROM daily_with_site WHERE park_id = 1
UNION ALL SELECT park_id, park_name, forecast_date, 'evapotranspiration', evapotranspiration,
       [0.08]::DOUBLE[] FROM daily_with_site WHERE park_id = 1
UNION ALL SELECT park_id, park_name, forecast_date, 'precipitation', precipitation,
       [0.20]::DOUBLE[] FROM daily_with_site WHERE park_id = 1
