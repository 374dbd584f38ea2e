SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS row_count,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       count("time") - count(recorded_at) AS bad_time_rows,
       count(*) - count(cities.city) AS bad_city_rows
FROM {{parsed_bronze}} LEFT JOIN cities USING (city)
WHERE ingested_at IS NOT NULL
GROUP BY window_start
