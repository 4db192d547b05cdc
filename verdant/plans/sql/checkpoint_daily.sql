-- needs: dedupe_keep_last
-- Daily rows from the checkpoint: the last line of each key, without further repairs.
SELECT park_id, CAST(NULL AS VARCHAR) AS park_name, forecast_date, soil_temperature_0cm, soil_moisture_0_to_1cm,
       evapotranspiration, precipitation
FROM dedupe_keep_last
