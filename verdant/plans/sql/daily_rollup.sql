-- needs: readings
-- One row per site, sent name and local day: two means and two sums (0 when empty).
SELECT park_id, park_name,
       CAST(reading_ts AT TIME ZONE 'America/New_York' AS DATE) AS forecast_date,
       round(avg(CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END), 9) AS soil_temperature_0cm,
       round(avg(CASE WHEN isnan(soil_moisture_0_to_1cm) THEN NULL ELSE soil_moisture_0_to_1cm END), 9) AS soil_moisture_0_to_1cm,
       round(coalesce(sum(CASE WHEN isnan(evapotranspiration) THEN NULL ELSE evapotranspiration END), 0), 9) AS evapotranspiration,
       round(coalesce(sum(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END), 0), 9) AS precipitation
FROM readings
WHERE park_id IS NOT NULL AND park_name IS NOT NULL AND reading_ts IS NOT NULL
GROUP BY 1, 2, 3
