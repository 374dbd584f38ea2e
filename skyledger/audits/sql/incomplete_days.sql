SELECT city, weather_date, latitude, longitude, record_count,
       coalesce(array_to_string([h FOR h IN range(24) IF NOT list_contains(present, h)], ','), '')
           AS missing_hours,
       count(*) OVER whole_day AS day_groups,
       (sum(record_count) OVER whole_day)::BIGINT AS day_records
FROM (SELECT city, weather_date, latitude, longitude,
             count(*) AS record_count, list(weather_hour) AS present
      FROM {{silver_hourly}} GROUP BY ALL)
WINDOW whole_day AS (PARTITION BY city, weather_date)
QUALIFY record_count <> 24
