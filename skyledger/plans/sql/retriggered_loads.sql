WITH raw_weather_hourly AS (
    SELECT flat.*, started_at AS ingested_at
    FROM {{flattened_documents}} AS flat
    JOIN {{landed_documents}} AS files ON file_path = source_file
    JOIN load_runs ON load_runs.logical_date = files.logical_date AND landed_at <= started_at)
SELECT *
FROM {{silver_hourly}}
JOIN (SELECT city, recorded_at, count(*) AS bronze_copies FROM {{parsed_bronze}} GROUP BY ALL)
USING (city, recorded_at)
