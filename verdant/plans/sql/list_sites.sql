-- needs: typed_sites
-- Typed sites ordered by name, then id.
SELECT *, CAST(row_number() OVER (ORDER BY name, park_id) AS INTEGER) AS row_pos FROM typed_sites
