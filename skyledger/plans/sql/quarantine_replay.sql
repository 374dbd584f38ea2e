WITH held AS (
    SELECT file_path, status AS reason FROM {{landing_file_audit}}
    WHERE status IN ('bad_path', 'unknown_city', 'malformed', 'mistyped')),
repaired AS (
    SELECT file_path, coalesce(repair, content) AS content, landed_at
    FROM landing_files SEMI JOIN held USING (file_path)
    LEFT JOIN (SELECT file_path, arg_max(content, (repaired_at, repair_id)) AS repair
               FROM landing_repairs GROUP BY ALL) USING (file_path)),
configured AS (FROM cities UNION ALL BY NAME FROM city_additions ANTI JOIN cities USING (city))
SELECT released.*, reason
FROM (WITH landing_files AS (FROM repaired), cities AS (FROM configured)
      FROM {{flattened_documents}}) AS released
JOIN held ON source_file = file_path
