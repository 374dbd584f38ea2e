WITH days AS (FROM {{city_day_figures}} SEMI JOIN cities USING (city))
FROM (
    SELECT weather_date, 'hottest' AS board,
           (row_number() OVER (PARTITION BY weather_date ORDER BY max_temp DESC, city))::INT
               AS place,
           city, max_temp AS temperature_celsius
    FROM days
    UNION ALL
    SELECT weather_date, 'coldest',
           (row_number() OVER (PARTITION BY weather_date ORDER BY min_temp, city))::INT,
           city, min_temp
    FROM days)
WHERE place <= 10
