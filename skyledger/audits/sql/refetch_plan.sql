WITH calendar AS (
    SELECT unnest(generate_series(min(known), max(known), INTERVAL 1 DAY))::DATE AS weather_date
    FROM (SELECT weather_date AS known FROM {{usable_readings}} SEMI JOIN cities USING (city))),
short_days AS (
    SELECT city, weather_date, 24 - count(DISTINCT weather_hour) AS missing
    FROM (SELECT city, weather_date FROM cities, calendar)
    LEFT JOIN {{silver_hourly}} USING (city, weather_date)
    GROUP BY city, weather_date
    HAVING missing > 0)
SELECT city, min(weather_date) AS first_date, max(weather_date) AS last_date,
       count(*) AS day_count, sum(missing)::BIGINT AS missing_hours
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY weather_date) AS n FROM short_days)
GROUP BY city, weather_date - n::INT
