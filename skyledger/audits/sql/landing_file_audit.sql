SELECT file_path, city, logical_date,
       CASE WHEN city IS NULL THEN 'bad_path'
            WHEN cities.city IS NULL THEN 'unknown_city'
            WHEN doc IS NULL THEN 'malformed'
            WHEN NOT well_typed THEN 'mistyped'
            WHEN len(times) = 0 THEN 'empty'
            WHEN len(temperatures) = len(times) AND len(humidities) = len(times) THEN 'ok'
            ELSE 'ragged' END AS status,
       if(status IN ('ok', 'ragged'), len(times), 0) AS row_count
FROM {{landed_documents}} LEFT JOIN cities USING (city)
