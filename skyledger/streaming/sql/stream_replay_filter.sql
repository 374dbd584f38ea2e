SELECT DISTINCT * EXCLUDE (batch_date) FROM raw_weather_arrivals
