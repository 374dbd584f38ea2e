SELECT run_id, logical_date,
       count(*) FILTER (landed_at <= started_at AND well_typed) AS files_processed,
       count(*) FILTER (landed_at <= started_at AND NOT well_typed) AS files_rejected,
       count(*) FILTER (landed_at > started_at) AS files_late,
       coalesce(sum(len(times)) FILTER (landed_at <= started_at AND well_typed), 0)::BIGINT
           AS rows_inserted,
       (SELECT count(*) FROM cities) - count(DISTINCT city) FILTER (landed_at <= started_at)
           AS cities_without_files
FROM load_runs
LEFT JOIN (FROM {{landed_documents}} SEMI JOIN cities USING (city)) USING (logical_date)
GROUP BY run_id, logical_date
