-- needs: typed_sites
-- Stored daily rows with their site name, ordered by site and date.
SELECT w.park_id, p.name AS park_name, w.forecast_date, w.soil_temperature_0cm, w.soil_moisture_0_to_1cm,
       w.evapotranspiration, w.precipitation,
       CAST(row_number() OVER (ORDER BY w.park_id, w.forecast_date) AS INTEGER) AS row_pos
FROM weather_forecast w JOIN typed_sites p ON p.park_id = w.park_id
