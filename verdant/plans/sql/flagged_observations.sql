-- needs: archive_observations, known_sites
-- Archive observations of known sites with the irrigation flag.
SELECT *, et0_fao_evapotranspiration >= 2 AND precipitation_sum < 3 AS irrigation_needed
FROM archive_observations WHERE park_id IN (SELECT park_id FROM known_sites)
