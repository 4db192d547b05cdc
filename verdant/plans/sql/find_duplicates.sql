-- needs: clipped_daily
-- Members of repeated (site, day) groups; the kept one has the greatest sent name.
SELECT park_id, forecast_date, park_name, group_size, park_name = top_name AS keep
FROM (SELECT park_id, forecast_date, park_name,
             count(*) OVER (PARTITION BY park_id, forecast_date) AS group_size,
             max(park_name) OVER (PARTITION BY park_id, forecast_date) AS top_name
      FROM clipped_daily)
WHERE group_size > 1
