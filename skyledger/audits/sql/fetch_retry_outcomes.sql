SELECT city, execution_date, count(*) AS attempts, count(*) FILTER (NOT good) AS failures,
       min(fetched_at) FILTER (good) AS first_success_at,
       CASE WHEN NOT bool_or(good) THEN 'never'
            WHEN min(attempt) FILTER (good) = 1 THEN 'first_try'
            WHEN min(attempt) FILTER (good) <= 3 THEN 'retried'
            ELSE 'after_retries' END AS outcome
FROM (SELECT *, row_number() OVER (PARTITION BY city, execution_date
                                   ORDER BY fetched_at, response_id) AS attempt
      FROM {{parsed_responses}})
GROUP BY city, execution_date
