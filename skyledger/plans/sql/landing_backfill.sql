WITH raw_weather_hourly AS (SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM {{flattened_documents}})
SELECT * EXCLUDE (last_ingested_at) FROM {{gold_daily}}
