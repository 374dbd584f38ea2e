WITH gold AS (
    SELECT city, weather_date, sum(record_count)::BIGINT AS records, max(last_ingested_at) AS newest
    FROM {{gold_daily}} GROUP BY ALL),
silver AS (
    WITH raw_weather_hourly AS {{history_with_arrivals}}
    SELECT city, weather_date, count(*) AS records, max(ingested_at) AS newest
    FROM {{silver_hourly}} GROUP BY ALL)
SELECT silver.city, silver.weather_date,
       coalesce(gold.records, 0) AS gold_records, gold.newest AS gold_ingested_at,
       silver.records AS silver_records, silver.newest AS silver_ingested_at
FROM silver
LEFT JOIN gold
    ON silver.city IS NOT DISTINCT FROM gold.city AND silver.weather_date = gold.weather_date
WHERE gold_records <> silver_records OR gold_ingested_at IS DISTINCT FROM silver_ingested_at
