-- Forecast payloads with each re-delivered payload_id counted once.
SELECT * FROM forecast_payloads
QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY requested_at) = 1
