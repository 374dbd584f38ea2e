SELECT city, recorded_at, column_name, bad_value, source_file
FROM (SELECT * REPLACE (weather_hour::DOUBLE AS weather_hour) FROM {{silver_hourly}})
UNPIVOT (bad_value FOR column_name IN (temperature_celsius, relative_humidity_pct, weather_hour))
JOIN (VALUES ('temperature_celsius', -90, 60), ('relative_humidity_pct', 0, 100),
             ('weather_hour', 0, 23)) AS bounds(column_name, low, high) USING (column_name)
WHERE bad_value NOT BETWEEN low AND high
