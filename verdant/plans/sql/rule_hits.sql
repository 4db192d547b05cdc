-- needs: known_daily, flatten_rules
-- Every rule against every known site-day on that same day.
SELECT d.park_id, d.forecast_date, r.task_id, r.phase, r.position, r.span_days, r.reason, r.field,
       coalesce(CASE r.operator WHEN 'gt' THEN v.x > r.value WHEN 'gte' THEN v.x >= r.value
                                WHEN 'lt' THEN v.x < r.value WHEN 'lte' THEN v.x <= r.value
                                WHEN 'eq' THEN v.x = r.value END, false) AS holds,
       v.x AS observed
FROM known_daily d CROSS JOIN flatten_rules r,
LATERAL (SELECT CASE r.field WHEN 'soil_temperature_0cm' THEN d.soil_temperature_0cm
                             WHEN 'soil_moisture_0_to_1cm' THEN d.soil_moisture_0_to_1cm
                             WHEN 'evapotranspiration' THEN d.evapotranspiration
                             WHEN 'precipitation' THEN d.precipitation END AS x) v
