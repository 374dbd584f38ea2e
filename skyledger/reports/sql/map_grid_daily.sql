SELECT weather_date,
       TRY_CAST(floor(latitude / 5) * 5 AS INT) AS cell_lat,
       TRY_CAST(floor(longitude / 5) * 5 AS INT) AS cell_lon,
       count(*) AS city_count, min(min_temp) AS min_temp, max(max_temp) AS max_temp,
       avg(mean_temp) AS mean_temp, avg(mean_humidity) AS mean_humidity
FROM {{city_day_figures}} JOIN cities USING (city)
GROUP BY ALL
