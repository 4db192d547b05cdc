-- needs: archive_observations
-- Irrigation is needed when ET0 is at least 2 mm and rain is under 3 mm.
SELECT park_id, observation_date, et0_fao_evapotranspiration >= 2 AND precipitation_sum < 3 AS irrigation_needed
FROM archive_observations
