-- needs: clean_daily, known_sites
-- Clean daily rows of known sites.
SELECT * FROM clean_daily WHERE park_id IN (SELECT park_id FROM known_sites)
