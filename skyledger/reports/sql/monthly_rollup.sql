WITH totals AS (
    SELECT city, date_trunc('month', weather_date)::DATE AS month_start, count(*) AS n,
           count(DISTINCT (city, weather_date)) AS city_days,
           min(temperature_celsius) AS min_temp_celsius,
           max(temperature_celsius) AS max_temp_celsius,
           sum(round(temperature_celsius * 10000)::HUGEINT) AS t,
           sum(round(relative_humidity_pct * 10000)::HUGEINT) AS h
    FROM {{silver_hourly}}
    WHERE city IS NOT NULL
    GROUP BY CUBE (city, month_start)
    HAVING n > 0)
SELECT CASE WHEN city IS NULL THEN if(month_start IS NULL, 'all', 'month')
            ELSE if(month_start IS NULL, 'city', 'city_month') END AS grain,
       city, month_start, n AS record_count, city_days, min_temp_celsius, max_temp_celsius,
       sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100 AS avg_temp_celsius,
       sign(h) * ((2 * abs(h) + 100 * n) // (200 * n)) / 100 AS avg_humidity_pct
FROM totals
