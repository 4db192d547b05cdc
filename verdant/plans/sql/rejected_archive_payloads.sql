-- Archive payloads without a daily block, or with a missing or short variable (first one named).
SELECT payload_id, park_id, CASE
  WHEN daily IS NULL THEN 'no_daily'
  WHEN daily['time'] IS NULL THEN 'missing:time'
  WHEN daily['soil_moisture_0_to_1cm'] IS NULL THEN 'missing:soil_moisture_0_to_1cm'
  WHEN daily['soil_temperature_0cm'] IS NULL THEN 'missing:soil_temperature_0cm'
  WHEN daily['precipitation_sum'] IS NULL THEN 'missing:precipitation_sum'
  WHEN daily['temperature_2m_max'] IS NULL THEN 'missing:temperature_2m_max'
  WHEN daily['temperature_2m_min'] IS NULL THEN 'missing:temperature_2m_min'
  WHEN daily['et0_fao_evapotranspiration'] IS NULL THEN 'missing:et0_fao_evapotranspiration'
  WHEN len(daily['soil_moisture_0_to_1cm']) <> len(daily['time']) THEN 'length:soil_moisture_0_to_1cm'
  WHEN len(daily['soil_temperature_0cm']) <> len(daily['time']) THEN 'length:soil_temperature_0cm'
  WHEN len(daily['precipitation_sum']) <> len(daily['time']) THEN 'length:precipitation_sum'
  WHEN len(daily['temperature_2m_max']) <> len(daily['time']) THEN 'length:temperature_2m_max'
  WHEN len(daily['temperature_2m_min']) <> len(daily['time']) THEN 'length:temperature_2m_min'
  WHEN len(daily['et0_fao_evapotranspiration']) <> len(daily['time']) THEN 'length:et0_fao_evapotranspiration'
END AS reason
FROM archive_payloads WHERE reason IS NOT NULL
