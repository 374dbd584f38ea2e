WITH raw_weather_hourly AS (FROM raw_weather_arrivals)
SELECT city, weather_date
FROM {{usable_readings}}
WHERE city IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT weather_hour) = 24
