SELECT source_file,
       count(*) FILTER (WHERE layer = 'bronze') AS bronze_rows,
       max(ingested_at) AS last_ingested_at,
       count(*) FILTER (WHERE layer = 'silver') AS silver_rows,
       min(weather_date) AS first_date, max(weather_date) AS last_date
FROM (SELECT 'bronze' AS layer, * FROM raw_weather_hourly
      UNION ALL BY NAME
      SELECT 'silver' AS layer, * FROM {{silver_hourly}})
WHERE source_file IS NOT NULL
GROUP BY source_file
