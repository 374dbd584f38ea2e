SELECT city, weather_date, weather_hour, count(*) AS readings,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       count(DISTINCT source_file) AS files
FROM {{silver_hourly}}
GROUP BY ALL
HAVING readings > 1
