SELECT strays.*, cities.city AS likely_city
FROM (SELECT city, count(*) AS row_count,
             min(weather_date) AS first_date, max(weather_date) AS last_date
      FROM {{silver_hourly}} ANTI JOIN cities USING (city)
      WHERE city IS NOT NULL
      GROUP BY city) AS strays
LEFT JOIN cities ON cities.city = lower(trim(strays.city, ' '))
