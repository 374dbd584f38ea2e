-- The features by which the configured cities are put into zones.
SELECT city, avg(temperature_celsius) AS mean_temp, stddev_pop(temperature_celsius) AS sd_temp,
       avg(relative_humidity_pct) AS mean_humidity
FROM {{silver_hourly}} SEMI JOIN cities USING (city)
GROUP BY city
