-- Typed checkpoint lines whose site id is an integer and whose date is a real YYYY-MM-DD date.
WITH t AS (
  SELECT line_no, park_name,
         regexp_replace(park_id, '^{WS}+|{WS}+$', '', 'g') AS pid,
         regexp_replace(forecast_date, '^{WS}+|{WS}+$', '', 'g') AS day,
         regexp_replace(soil_temperature_0cm, '^{WS}+|{WS}+$', '', 'g') AS t,
         regexp_replace(soil_moisture_0_to_1cm, '^{WS}+|{WS}+$', '', 'g') AS m,
         regexp_replace(evapotranspiration, '^{WS}+|{WS}+$', '', 'g') AS et,
         regexp_replace(precipitation, '^{WS}+|{WS}+$', '', 'g') AS p
  FROM daily_checkpoint
)
SELECT line_no, TRY_CAST(pid AS BIGINT) AS park_id, park_name, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS forecast_date,
       CASE WHEN regexp_matches(t, '{DECIMAL}') THEN TRY_CAST(t AS DOUBLE) END AS soil_temperature_0cm,
       CASE WHEN regexp_matches(m, '{DECIMAL}') THEN TRY_CAST(m AS DOUBLE) END AS soil_moisture_0_to_1cm,
       CASE WHEN regexp_matches(et, '{DECIMAL}') THEN TRY_CAST(et AS DOUBLE) END AS evapotranspiration,
       CASE WHEN regexp_matches(p, '{DECIMAL}') THEN TRY_CAST(p AS DOUBLE) END AS precipitation
FROM t
WHERE regexp_matches(pid, '{INTEGER}') AND TRY_CAST(pid AS BIGINT) IS NOT NULL
  AND regexp_matches(day, '{ISODATE}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
