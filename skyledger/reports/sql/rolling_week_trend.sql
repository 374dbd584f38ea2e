WITH days AS {{city_day_figures}}
SELECT today.city, today.weather_date, today.mean_temp AS day_mean,
       count(*) AS week_days, avg(past.mean_temp) AS week_mean,
       today.mean_temp - max(past.mean_temp) FILTER (past.weather_date = today.weather_date - 1)
           AS day_change
FROM days AS today
JOIN days AS past
    ON past.city = today.city
   AND past.weather_date BETWEEN today.weather_date - 6 AND today.weather_date
GROUP BY today.city, today.weather_date, today.mean_temp
