-- needs: typed_sites, clean_daily
-- Typed sites without any cleaned daily row.
SELECT park_id, name FROM typed_sites WHERE park_id NOT IN (SELECT park_id FROM clean_daily)
