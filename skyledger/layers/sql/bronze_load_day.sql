SELECT *
FROM {{flattened_documents}}
WHERE split_part(source_file, '/', 4) = '2024-03-31'
