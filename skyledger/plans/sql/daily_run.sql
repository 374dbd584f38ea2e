WITH landing_files AS (SELECT file_path, content, fetched_at AS landed_at FROM {{landed_answers}})
FROM {{landing_backfill}}
