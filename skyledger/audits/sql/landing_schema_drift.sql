WITH used AS (
    SELECT file_path, logical_date, doc, count(*) OVER (PARTITION BY logical_date) AS documents
    FROM {{landed_documents}}
    WHERE logical_date IS NOT NULL AND doc IS NOT NULL),
parents AS (
    SELECT file_path, member.key AS field, member.type, member.value
    FROM used, json_each(doc) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY file_path, member.key)),
children AS (
    SELECT file_path, objects.field || '.' || member.key, member.type, member.value
    FROM (FROM parents WHERE type = 'OBJECT') AS objects, json_each(objects.value) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY file_path, objects.field, member.key))
SELECT logical_date, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT file_path) AS files,
       count(DISTINCT file_path) / any_value(documents) AS share
FROM (FROM parents UNION ALL FROM children) JOIN used USING (file_path)
GROUP BY ALL
