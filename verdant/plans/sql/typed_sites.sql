-- needs: known_sites
-- Typed site dimension: trimmed text, parsed coordinates, truncated area.
SELECT park_id,
       regexp_replace(name, '^{WS}+|{WS}+$', '', 'g') AS name,
       regexp_replace(location, '^{WS}+|{WS}+$', '', 'g') AS location,
       CASE WHEN regexp_matches(regexp_replace(area_size, '^{WS}+|{WS}+$', '', 'g'), '{DECIMAL}')
            THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(area_size, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS area_size,
       regexp_replace(park_type, '^{WS}+|{WS}+$', '', 'g') AS park_type,
       CAST(regexp_replace(latitude, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE) AS latitude,
       CAST(regexp_replace(longitude, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE) AS longitude
FROM known_sites
