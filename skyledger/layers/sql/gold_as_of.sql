WITH known AS (
    FROM raw_weather_hourly
    WHERE ingested_at IS NULL OR ingested_at < TIMESTAMPTZ '2024-03-18 00:00:00+00')
FROM (WITH raw_weather_hourly AS (FROM known) FROM {{gold_daily}})
