WITH documents AS (
    SELECT 'landing' AS feed, city, landed_at AS ingested_at, times, temperatures, humidities
    FROM {{landed_documents}} WHERE well_typed
    UNION ALL
    SELECT 'responses', city, fetched_at, times, temperatures, humidities
    FROM {{parsed_responses}} WHERE good AND well_typed),
raw_weather_hourly AS (
    SELECT 'history' AS feed, * FROM main.raw_weather_hourly
    UNION ALL BY NAME
    SELECT 'arrivals' AS feed, * FROM raw_weather_arrivals
    UNION ALL BY NAME
    SELECT feed, city, ingested_at, unnest(times) AS "time",
           unnest(temperatures) AS temperature_2m, unnest(humidities) AS relative_humidity_2m
    FROM documents)
SELECT city, recorded_at,
       temperature_2m AS temperature_celsius, relative_humidity_2m AS relative_humidity_pct,
       feed, ingested_at AS seen_at, count(*) OVER (PARTITION BY city, recorded_at) AS candidates
FROM {{parsed_bronze}} SEMI JOIN cities USING (city)
WHERE complete AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, recorded_at
    ORDER BY ingested_at DESC NULLS LAST, feed DESC,
             temperature_2m DESC, relative_humidity_2m DESC) = 1
