-- The answers that land, each with its path.
SELECT *,
       format('weather/raw/{}/{}/weather_{}.json', city, execution_date,
              strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S')) AS file_path
FROM {{parsed_responses}} JOIN cities USING (city)
WHERE good
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, response_id DESC) = 1
