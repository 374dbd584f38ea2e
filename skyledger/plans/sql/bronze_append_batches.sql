SELECT batch_date, count(*) AS rows_appended,
       count(DISTINCT source_file) AS files, count(DISTINCT city) AS cities,
       ((SELECT count(*) FROM raw_weather_hourly)
        + sum(count(*)) OVER (ORDER BY batch_date))::BIGINT
           AS table_rows
FROM raw_weather_arrivals
GROUP BY batch_date
