SELECT file_path, logical_date, landed_at,
       strlen(content) AS content_bytes, sha256(content) AS content_sha256
FROM {{landed_documents}}
