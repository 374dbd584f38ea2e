WITH facts AS (
    SELECT (SELECT count(*) FROM {{silver_hourly}}) AS silver_rows,
           (SELECT count(*) FROM {{gold_daily}}) AS gold_rows,
           (SELECT count(*) FROM {{silver_checks}} WHERE NOT passed) AS failed)
SELECT step_no, step,
       CASE WHEN failed = 0 OR step_no = 1 THEN 'succeeded'
            WHEN step_no = 2 THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN step_no <= 2 THEN silver_rows WHEN failed = 0 THEN gold_rows END AS row_count,
       CASE WHEN step_no = 2 THEN failed WHEN status = 'succeeded' THEN 0 END AS failed_checks
FROM facts,
     (VALUES (1, 'build_silver'), (2, 'check_silver'), (3, 'build_gold'), (4, 'check_gold'))
     AS steps(step_no, step)
