-- needs: daily_rollup
-- Exact median of each metric over all rollup rows.
SELECT median(soil_temperature_0cm) AS soil_temperature_0cm,
       median(soil_moisture_0_to_1cm) AS soil_moisture_0_to_1cm,
       median(evapotranspiration) AS evapotranspiration,
       median(precipitation) AS precipitation
FROM daily_rollup
