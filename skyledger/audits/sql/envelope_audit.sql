WITH files AS (
    SELECT file_path, city, logical_date::VARCHAR AS folder_date,
           coalesce(json_type(doc, '$._metadata') = 'OBJECT', false) AS enveloped,
           doc ->> '$._metadata.city' AS said_city,
           doc ->> '$._metadata.execution_date' AS said_date,
           [t[1:10] FOR t IN times
            IF strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = t] AS dates
    FROM {{loadable_documents}})
SELECT file_path, 'no_envelope' AS finding, NULL AS expected, NULL AS found
FROM files WHERE NOT enveloped
UNION ALL
SELECT file_path, 'city', city, said_city
FROM files WHERE enveloped AND said_city IS DISTINCT FROM city
UNION ALL
SELECT file_path, 'execution_date', folder_date, said_date
FROM files WHERE enveloped AND said_date IS DISTINCT FROM folder_date
UNION ALL
SELECT file_path, 'data_date', folder_date, list_min(dates)
FROM files WHERE len(dates) > 0 AND NOT list_contains(dates, folder_date)
