WITH bad AS (
    SELECT DISTINCT source_file FROM raw_weather_hourly
    WHERE isfinite(temperature_2m) AND temperature_2m NOT BETWEEN -90 AND 60
       OR isfinite(relative_humidity_2m) AND relative_humidity_2m NOT BETWEEN 0 AND 100),
displaced AS (SELECT city, recorded_at FROM {{silver_hourly}} SEMI JOIN bad USING (source_file)),
remaining AS (FROM raw_weather_hourly ANTI JOIN bad USING (source_file)),
restored AS (
    FROM (WITH raw_weather_hourly AS (FROM remaining) FROM {{silver_hourly}}) AS s
    SEMI JOIN displaced AS d
        ON s.city IS NOT DISTINCT FROM d.city AND s.recorded_at = d.recorded_at)
SELECT *,
       (SELECT count(*) FROM restored AS r
        WHERE r.city IS NOT DISTINCT FROM g.city AND r.weather_date = g.weather_date
          AND r.latitude IS NOT DISTINCT FROM g.latitude
          AND r.longitude IS NOT DISTINCT FROM g.longitude) AS restored_records
FROM (WITH raw_weather_hourly AS (FROM remaining) FROM {{gold_daily}}) AS g
