SELECT weather_date, count(*) FILTER (lag < 0) AS early_cities,
       count(*) FILTER (lag = 0) AS on_time_cities, count(*) FILTER (lag > 0) AS late_cities,
       max(lag)::INT AS max_lag_days
FROM (SELECT weather_date, (min(ingested_at) AT TIME ZONE 'UTC')::DATE - weather_date AS lag
      FROM {{usable_readings}}
      WHERE city IS NOT NULL AND ingested_at IS NOT NULL
      GROUP BY city, weather_date)
GROUP BY ALL
