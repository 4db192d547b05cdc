-- needs: daily_rollup, fill_values
-- Rollup rows with nulls replaced by the metric's median.
SELECT d.park_id, d.park_name, d.forecast_date,
       coalesce(d.soil_temperature_0cm, f.soil_temperature_0cm) AS soil_temperature_0cm,
       coalesce(d.soil_moisture_0_to_1cm, f.soil_moisture_0_to_1cm) AS soil_moisture_0_to_1cm,
       coalesce(d.evapotranspiration, f.evapotranspiration) AS evapotranspiration,
       coalesce(d.precipitation, f.precipitation) AS precipitation
FROM daily_rollup d CROSS JOIN fill_values f
