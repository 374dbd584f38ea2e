SELECT file_path, city, latitude, longitude, fetched_at AS ingested_at,
       'https://forecast.example/hourly' AS source_url, execution_date, len(times) AS hour_count
FROM {{landed_answers}}
