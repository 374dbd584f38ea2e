-- Bronze with its time parsed (null if not valid) and a flag for complete rows.
SELECT *,
       CASE WHEN strftime(try_strptime("time", '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = "time"
            THEN try_strptime("time", '%Y-%m-%dT%H:%M') END AS recorded_at,
       coalesce("time" IS NOT NULL AND isfinite(temperature_2m) AND isfinite(relative_humidity_2m),
                false) AS complete
FROM raw_weather_hourly
