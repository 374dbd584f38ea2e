FROM (
    SELECT 'bronze' AS layer, city, latitude, longitude, "time",
           temperature_2m AS temperature, relative_humidity_2m AS humidity, ingested_at, source_file
    FROM raw_weather_hourly
    UNION ALL
    SELECT 'silver', city, latitude, longitude, strftime(recorded_at, '%Y-%m-%dT%H:%M'),
           temperature_celsius, relative_humidity_pct, ingested_at, source_file
    FROM {{silver_hourly}})
QUALIFY row_number() OVER (
    PARTITION BY layer
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, "time" DESC NULLS LAST,
             city DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST) <= 10
