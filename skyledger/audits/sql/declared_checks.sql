-- Every cell of every layer becomes a row, and rules are joined to their cells.
WITH bronze AS (FROM raw_weather_hourly), silver AS {{silver_hourly}}, gold AS {{gold_daily}},
known AS (
    SELECT 'bronze' AS layer, column_name, column_type FROM (DESCRIBE FROM bronze)
    UNION ALL SELECT 'silver', column_name, column_type FROM (DESCRIBE FROM silver)
    UNION ALL SELECT 'gold', column_name, column_type FROM (DESCRIBE FROM gold)),
cells AS (
    FROM (SELECT 'bronze' AS layer, COLUMNS(*)::VARCHAR FROM bronze
          UNION ALL BY NAME SELECT 'silver' AS layer, COLUMNS(*)::VARCHAR FROM silver
          UNION ALL BY NAME SELECT 'gold' AS layer, COLUMNS(*)::VARCHAR FROM gold)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (layer))))),
counted AS (
    SELECT rule_id,
           CASE kind
               WHEN 'not_null' THEN count(cells.layer) - count(cell)
               WHEN 'in_range' THEN count(*) FILTER (TRY_CAST(cell AS DOUBLE) < min_value
                                                     OR TRY_CAST(cell AS DOUBLE) > max_value)
               ELSE count(DISTINCT cell) FILTER (cell NOT IN (SELECT city FROM cities))
           END AS failures
    FROM check_rules
    JOIN known USING (layer, column_name)
    LEFT JOIN cells USING (layer, column_name)
    WHERE kind = 'not_null'
       OR kind = 'in_range' AND column_type IN ('DOUBLE', 'BIGINT')
       OR kind = 'accepted_values' AND column_type = 'VARCHAR'
    GROUP BY rule_id, kind)
SELECT rule_id, layer, column_name, kind, failures,
       CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass'
            WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM check_rules LEFT JOIN counted USING (rule_id)
