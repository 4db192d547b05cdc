-- needs: typed_sites
-- The first site by name, then id.
SELECT park_id, name FROM typed_sites ORDER BY name, park_id LIMIT 1
