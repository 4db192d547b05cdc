-- needs: checkpoint_rows
-- The last line of each (site, day) in file order.
SELECT line_no, park_id, forecast_date, soil_temperature_0cm, soil_moisture_0_to_1cm, evapotranspiration, precipitation
FROM checkpoint_rows
QUALIFY row_number() OVER (PARTITION BY park_id, forecast_date ORDER BY line_no DESC) = 1
