-- needs: known_daily, flatten_rules
-- Same-site rows up to K calendar days before and after each known site-day.
WITH span AS (SELECT coalesce(max(span_days), 0) AS k FROM flatten_rules WHERE phase IN (2, 4))
SELECT a.park_id, a.forecast_date, CAST(b.forecast_date - a.forecast_date AS INTEGER) AS offset_days,
       b.forecast_date AS neighbour_date
FROM known_daily a JOIN known_daily b ON a.park_id = b.park_id, span
WHERE b.forecast_date <> a.forecast_date AND abs(b.forecast_date - a.forecast_date) <= span.k
