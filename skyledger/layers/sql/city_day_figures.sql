-- Unrounded daily figures of the named cities.
SELECT city, weather_date,
       min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
       avg(temperature_celsius) AS mean_temp, avg(relative_humidity_pct) AS mean_humidity
FROM {{silver_hourly}}
WHERE city IS NOT NULL
GROUP BY ALL
