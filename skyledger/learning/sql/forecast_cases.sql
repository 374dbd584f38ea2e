-- The held-out days that get a forecast: full days after a full day.
WITH full_days AS (
    SELECT city, weather_date, avg(temperature_celsius) AS day_mean
    FROM {{silver_hourly}}
    WHERE city IS NOT NULL AND temperature_celsius BETWEEN -90 AND 60
    GROUP BY ALL
    HAVING count(DISTINCT weather_hour) = 24)
SELECT today.city, today.weather_date,
       today.day_mean AS actual_mean, eve.day_mean AS previous_mean
FROM full_days today
JOIN full_days eve ON eve.city = today.city AND eve.weather_date = today.weather_date - 1
WHERE today.weather_date >= DATE '2024-03-11'
