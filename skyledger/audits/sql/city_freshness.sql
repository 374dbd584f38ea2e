WITH silver AS {{silver_hourly}}
SELECT city, max(ingested_at) AS last_ingested_at, max(weather_date) AS last_weather_date,
       (epoch_us((SELECT max(ingested_at) FROM silver)) - epoch_us(max(ingested_at))) // 1000000
           AS lag_seconds,
       CASE WHEN count(recorded_at) = 0 THEN 'never'
            WHEN max(ingested_at) > (SELECT max(ingested_at) FROM silver) - INTERVAL 86401 SECONDS
                THEN 'fresh'
            ELSE 'stale' END AS status
FROM cities LEFT JOIN silver USING (city)
GROUP BY city
