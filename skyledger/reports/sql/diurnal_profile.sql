SELECT city, weather_hour, count(*) AS readings, avg(temperature_celsius) AS mean_temp,
       stddev_samp(temperature_celsius) AS sd_temp, avg(relative_humidity_pct) AS mean_humidity,
       avg(temperature_celsius) - any_value(city_mean) AS temp_offset
FROM (SELECT *, avg(temperature_celsius) OVER (PARTITION BY city) AS city_mean
      FROM {{silver_hourly}})
WHERE city IS NOT NULL
GROUP BY city, weather_hour
