-- needs: clean_daily, known_sites
-- Cleaned daily rows of unknown sites.
SELECT * FROM clean_daily WHERE park_id NOT IN (SELECT park_id FROM known_sites)
