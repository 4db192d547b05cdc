-- One observation per site and date of accepted archive payloads; the latest fetch wins.
WITH acc AS (
  SELECT payload_id, park_id, fetched_at, daily FROM archive_payloads
  WHERE daily IS NOT NULL AND daily['time'] IS NOT NULL
    AND len(daily['soil_moisture_0_to_1cm']) = len(daily['time'])
    AND len(daily['soil_temperature_0cm']) = len(daily['time'])
    AND len(daily['precipitation_sum']) = len(daily['time'])
    AND len(daily['temperature_2m_max']) = len(daily['time'])
    AND len(daily['temperature_2m_min']) = len(daily['time'])
    AND len(daily['et0_fao_evapotranspiration']) = len(daily['time'])
), pos AS (
  SELECT *, unnest(range(1, len(daily['time']) + 1)) AS i FROM acc
)
SELECT park_id, TRY_CAST(daily['time'][i] AS DATE) AS observation_date,
       daily['soil_moisture_0_to_1cm'][i] AS soil_moisture_0_to_1cm,
       daily['soil_temperature_0cm'][i] AS soil_temperature_0cm,
       daily['precipitation_sum'][i] AS precipitation_sum,
       daily['temperature_2m_max'][i] AS temperature_2m_max,
       daily['temperature_2m_min'][i] AS temperature_2m_min,
       daily['et0_fao_evapotranspiration'][i] AS et0_fao_evapotranspiration,
       payload_id
FROM pos
QUALIFY row_number() OVER (PARTITION BY park_id, TRY_CAST(daily['time'][i] AS DATE) ORDER BY fetched_at DESC, payload_id DESC) = 1
