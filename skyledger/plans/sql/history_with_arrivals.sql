SELECT * FROM main.raw_weather_hourly
UNION ALL BY NAME
SELECT * EXCLUDE (batch_date) FROM raw_weather_arrivals
