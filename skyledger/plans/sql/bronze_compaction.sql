SELECT * FROM raw_weather_hourly WHERE ingested_at >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
UNION
SELECT city, latitude, longitude, strftime(recorded_at, '%Y-%m-%dT%H:%M'),
       temperature_celsius, relative_humidity_pct, ingested_at, source_file
FROM {{silver_hourly}}
