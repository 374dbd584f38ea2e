SELECT city, date_trunc('month', weather_date)::DATE AS month_start, count(*) AS day_count,
       sum(if(midpoint < 18, 18 - midpoint, 0)) AS heating_degree_days,
       sum(if(midpoint > 18, midpoint - 18, 0)) AS cooling_degree_days
FROM (SELECT city, weather_date,
             (min(temperature_celsius) + max(temperature_celsius)) / 2 AS midpoint
      FROM {{silver_hourly}}
      WHERE city IS NOT NULL AND temperature_celsius BETWEEN -90 AND 60
      GROUP BY ALL)
GROUP BY ALL
