SELECT city, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*) AS day_count,
       max(max_temp) AS peak_temp,
       first(weather_date ORDER BY max_temp DESC, weather_date) AS peak_date
FROM (SELECT *,
             weather_date - (row_number() OVER (PARTITION BY city ORDER BY weather_date))::INT
                 AS run
      FROM {{city_day_figures}} WHERE max_temp >= 32)
GROUP BY city, run
HAVING day_count >= 3
