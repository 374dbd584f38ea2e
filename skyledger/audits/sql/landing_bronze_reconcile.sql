SELECT file_path, any_value(len(times)) AS expected_rows, count(source_file) AS loaded_rows,
       count(DISTINCT ingested_at) AS loads,
       CASE WHEN loaded_rows = expected_rows THEN 'complete' WHEN loaded_rows = 0 THEN 'missing'
            WHEN loaded_rows < expected_rows THEN 'partial' ELSE 'repeated' END AS status
FROM {{loadable_documents}} LEFT JOIN raw_weather_hourly ON source_file = file_path
GROUP BY file_path
