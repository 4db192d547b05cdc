-- needs: daily_rollup
-- Per metric: nulls of the rollup and the exact median of its non-null values.
SELECT 'soil_temperature_0cm' AS metric, count(*) FILTER (WHERE soil_temperature_0cm IS NULL) AS null_count,
       median(soil_temperature_0cm) AS fill_value FROM daily_rollup
UNION ALL SELECT 'soil_moisture_0_to_1cm', count(*) FILTER (WHERE soil_moisture_0_to_1cm IS NULL),
       median(soil_moisture_0_to_1cm) FROM daily_rollup
UNION ALL SELECT 'evapotranspiration', count(*) FILTER (WHERE evapotranspiration IS NULL),
       median(evapotranspiration) FROM daily_rollup
UNION ALL SELECT 'precipitation', count(*) FILTER (WHERE precipitation IS NULL),
       median(precipitation) FROM daily_rollup
