-- needs: flagged_observations
-- Archive observations of the season as daily rows in the rules' units, clipped to their valid ranges.
SELECT park_id, CAST(NULL AS VARCHAR) AS park_name, observation_date AS forecast_date,
       CASE WHEN t < -10 THEN -10 WHEN t > 130 THEN 130 ELSE t END AS soil_temperature_0cm,
       CASE WHEN m < 0 THEN 0 WHEN m > 1 THEN 1 ELSE m END AS soil_moisture_0_to_1cm,
       CASE WHEN e < 0 THEN 0 WHEN e > 1.5 THEN 1.5 ELSE e END AS evapotranspiration,
       CASE WHEN r < 0 THEN 0 WHEN r > 15 THEN 15 ELSE r END AS precipitation
FROM (SELECT park_id, observation_date,
             round(CASE WHEN NOT isnan(soil_temperature_0cm) THEN soil_temperature_0cm * 9 / 5 + 32 END, 9) AS t,
             round(CASE WHEN NOT isnan(soil_moisture_0_to_1cm) THEN soil_moisture_0_to_1cm END, 9) AS m,
             round(CASE WHEN NOT isnan(et0_fao_evapotranspiration) THEN et0_fao_evapotranspiration / 25.4 END, 9) AS e,
             round(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum / 25.4 END, 9) AS r
      FROM flagged_observations WHERE observation_date BETWEEN DATE '2025-02-24' AND DATE '2025-04-13')
