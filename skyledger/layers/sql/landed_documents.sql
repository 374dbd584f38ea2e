-- Every landed file, parsed; city and logical date are null unless the path is valid.
WITH texts AS (
    SELECT file_path, content, landed_at,
           CASE WHEN part[1:2] = ['weather', 'raw'] AND part[3] <> '' AND len(part) > 4
                     AND TRY_CAST(part[4] AS DATE)::VARCHAR = part[4]
                THEN TRY_CAST(part[4] AS DATE) END AS logical_date,
           CASE WHEN logical_date IS NOT NULL THEN part[3] END AS city
    FROM (SELECT *, string_split(file_path, '/') AS part FROM landing_files))
FROM {{parsed_texts}}
