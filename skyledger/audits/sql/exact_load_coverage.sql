-- The true counts that the load sketches estimate.
WITH loads AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date, source_file,
           CASE WHEN city IS NOT NULL AND "time" IS NOT NULL THEN [city, "time"] END AS city_hour
    FROM raw_weather_hourly WHERE ingested_at IS NOT NULL),
firsts AS (SELECT min(load_date) AS first_date
           FROM loads WHERE city_hour IS NOT NULL GROUP BY city_hour)
SELECT load_date, count(*) AS row_count, count(DISTINCT source_file) AS files,
       count(DISTINCT city_hour) AS city_hours,
       (SELECT count(*) FROM firsts WHERE first_date <= load_date) AS city_hours_to_date
FROM loads
GROUP BY load_date
