WITH silver AS {{silver_hourly}},
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(['city', 'recorded_at', 'temperature_celsius',
                                              'relative_humidity_pct', 'weather_date']))
             FROM silver)
    ON COLUMNS(*) INTO NAME column_name VALUE failures)
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, column_name, failures, failures AS failing_rows FROM nulls
    UNION ALL
    SELECT 'accepted_values', 'city', count(DISTINCT city), count(city)
    FROM silver ANTI JOIN cities USING (city))
