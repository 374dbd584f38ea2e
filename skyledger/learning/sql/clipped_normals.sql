WITH RECURSIVE clipping(city, weather_hour, passes, remaining) AS (
    SELECT city, weather_hour, 0, list(temperature_celsius)
    FROM {{silver_hourly}} WHERE city IS NOT NULL GROUP BY city, weather_hour
    UNION ALL
    SELECT city, weather_hour, passes + 1, survivors
    FROM (SELECT *, [t FOR t IN remaining IF abs(t - mean) <= 3 * sd + 1e-6] AS survivors
          FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS sd
                FROM clipping))
    WHERE len(survivors) < len(remaining))
SELECT city, weather_hour, min(len(remaining)) AS kept,
       max(len(remaining)) - min(len(remaining)) AS discarded, max(passes) AS rounds,
       list_avg(arg_max(remaining, passes)) AS normal_temp,
       list_stddev_pop(arg_max(remaining, passes)) AS sd_temp
FROM clipping
GROUP BY ALL
