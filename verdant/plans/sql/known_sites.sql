-- Sites whose trimmed latitude and longitude are plain decimal numbers.
SELECT * FROM park_sites
WHERE regexp_matches(regexp_replace(latitude, '^{WS}+|{WS}+$', '', 'g'), '{DECIMAL}')
  AND regexp_matches(regexp_replace(longitude, '^{WS}+|{WS}+$', '', 'g'), '{DECIMAL}')
