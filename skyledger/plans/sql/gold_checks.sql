WITH gold AS {{gold_daily}}
SELECT 'not_null' AS check_name, column_name, (SELECT count(*) FROM gold) AS checked_rows,
       failures, failures = 0 AS passed
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['city', 'weather_date', 'record_count'])) FROM gold)
      ON COLUMNS(*) INTO NAME column_name VALUE failures)
