SELECT 'silver' AS layer, check_name, column_name, checked_rows, failures, passed
FROM (WITH raw_weather_hourly AS {{history_with_arrivals}}
      SELECT *, (SELECT count(*) FROM {{silver_hourly}}) AS checked_rows FROM {{silver_checks}})
UNION ALL
SELECT 'gold', * FROM {{gold_checks}}
