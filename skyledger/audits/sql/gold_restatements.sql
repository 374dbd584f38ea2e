WITH punctual AS (
    WITH raw_weather_hourly AS (
        FROM main.raw_weather_hourly
        WHERE ingested_at IS NULL
           OR (ingested_at AT TIME ZONE 'UTC')::DATE <= TRY_CAST("time"[1:10] AS DATE))
    SELECT * EXCLUDE (last_ingested_at) FROM {{gold_daily}}),
latest AS (SELECT * EXCLUDE (last_ingested_at) FROM {{gold_daily}})
SELECT coalesce(n.city, o.city) AS city, coalesce(n.weather_date, o.weather_date) AS weather_date,
       coalesce(n.latitude, o.latitude) AS latitude,
       coalesce(n.longitude, o.longitude) AS longitude,
       CASE WHEN o.record_count IS NULL THEN 'added' WHEN n.record_count IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       o.record_count AS old_record_count, n.record_count AS new_record_count,
       o.avg_temp_celsius AS old_avg_temp_celsius, n.avg_temp_celsius AS new_avg_temp_celsius
FROM punctual AS o
FULL JOIN latest AS n
    ON o.city IS NOT DISTINCT FROM n.city AND o.weather_date = n.weather_date
   AND o.latitude IS NOT DISTINCT FROM n.latitude AND o.longitude IS NOT DISTINCT FROM n.longitude
WHERE o IS DISTINCT FROM n
