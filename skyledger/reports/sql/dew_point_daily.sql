SELECT city, weather_date, count(*) AS readings, avg(dew) AS mean_dew_point,
       max(dew) AS max_dew_point, count(*) FILTER (round(dew, 6) >= 20) AS muggy_readings
FROM (SELECT *, ln(relative_humidity_pct / 100)
                + 17.62 * temperature_celsius / (243.12 + temperature_celsius) AS g,
             243.12 * g / (17.62 - g) AS dew
      FROM {{silver_hourly}}
      WHERE city IS NOT NULL AND temperature_celsius BETWEEN -90 AND 60
        AND relative_humidity_pct > 0 AND relative_humidity_pct <= 100)
GROUP BY ALL
