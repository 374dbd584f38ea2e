-- Every answer, parsed; `good` ones have a 2xx status and a JSON object.
WITH texts AS (SELECT *, body AS content FROM forecast_responses)
SELECT *, coalesce(status_code BETWEEN 200 AND 299, false) AND doc IS NOT NULL AS good
FROM {{parsed_texts}}
