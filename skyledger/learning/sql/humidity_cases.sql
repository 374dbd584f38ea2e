-- The hours that get an estimate of humidity: held-out readings, and gaps that have a temperature.
WITH silver AS {{silver_hourly}},
labelled AS (
    SELECT *, weather_date < DATE '2024-03-18' AS trains
    FROM silver
    WHERE temperature_celsius BETWEEN -90 AND 60 AND relative_humidity_pct BETWEEN 0 AND 100),
gaps AS (
    SELECT DISTINCT ON (city, recorded_at) city, recorded_at, temperature_2m
    FROM {{parsed_bronze}} ANTI JOIN silver USING (city, recorded_at)
    WHERE recorded_at IS NOT NULL AND isfinite(temperature_2m)
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, temperature_2m DESC)
SELECT *
FROM (SELECT city, recorded_at, 'test' AS role, temperature_celsius,
             relative_humidity_pct AS actual_humidity
      FROM labelled WHERE NOT trains
      UNION ALL
      SELECT city, recorded_at, 'gap', temperature_2m, NULL FROM gaps)
WHERE city IN (SELECT city FROM labelled WHERE trains)
