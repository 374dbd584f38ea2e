SELECT city, count(*) AS readings, max(recorded_at) AS latest_at,
       last(temperature_celsius ORDER BY recorded_at) AS latest_temp,
       last(relative_humidity_pct ORDER BY recorded_at) AS latest_humidity,
       max(temperature_celsius) AS high_temp,
       first(recorded_at ORDER BY temperature_celsius DESC, recorded_at) AS high_at,
       min(temperature_celsius) AS low_temp,
       first(recorded_at ORDER BY temperature_celsius, recorded_at) AS low_at,
       median(temperature_celsius) AS median_temp
FROM {{silver_hourly}}
WHERE city IS NOT NULL
GROUP BY city
