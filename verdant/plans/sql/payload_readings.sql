-- needs: classified_payloads
-- One reading per accepted payload and time position; NaN becomes null.
WITH pos AS (
  SELECT payload_id, park_id, park_name, t0, step, vars, unnest(range(n)) AS i
  FROM classified_payloads WHERE reason IS NULL
)
SELECT payload_id, park_id, park_name, to_timestamp(t0 + i * step) AS reading_ts,
       CASE WHEN isnan(vars[1][i + 1]) THEN NULL ELSE vars[1][i + 1] END AS soil_temperature_0cm,
       CASE WHEN isnan(vars[2][i + 1]) THEN NULL ELSE vars[2][i + 1] END AS soil_moisture_0_to_1cm,
       CASE WHEN isnan(vars[3][i + 1]) THEN NULL ELSE vars[3][i + 1] END AS evapotranspiration,
       CASE WHEN isnan(vars[4][i + 1]) THEN NULL ELSE vars[4][i + 1] END AS precipitation
FROM pos
