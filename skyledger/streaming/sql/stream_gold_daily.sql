WITH raw_weather_hourly AS (FROM raw_weather_arrivals)
FROM {{gold_daily}}
