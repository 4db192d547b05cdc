-- Hourly readings with each re-delivered reading_id counted once.
SELECT * FROM hourly_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
