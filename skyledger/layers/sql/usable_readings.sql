-- The complete bronze rows with a valid time, under silver's names.
SELECT city, latitude, longitude, recorded_at,
       temperature_2m AS temperature_celsius, relative_humidity_2m AS relative_humidity_pct,
       ingested_at, source_file,
       recorded_at::DATE AS weather_date, hour(recorded_at) AS weather_hour
FROM {{parsed_bronze}}
WHERE complete AND recorded_at IS NOT NULL
