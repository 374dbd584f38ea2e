-- Means are rounded in integer arithmetic, from sums in ten-thousandths.
SELECT * REPLACE (
    sign(avg_temp_celsius)
        * ((2 * abs(avg_temp_celsius) + 100 * record_count) // (200 * record_count)) / 100
        AS avg_temp_celsius,
    sign(avg_humidity_pct)
        * ((2 * abs(avg_humidity_pct) + 100 * record_count) // (200 * record_count)) / 100
        AS avg_humidity_pct)
FROM (
    SELECT city, weather_date, latitude, longitude,
           min(t) AS min_temp_celsius, max(t) AS max_temp_celsius,
           sum(round(t * 10000)::HUGEINT) AS avg_temp_celsius,
           min(h) AS min_humidity_pct, max(h) AS max_humidity_pct,
           sum(round(h * 10000)::HUGEINT) AS avg_humidity_pct,
           count(*) AS record_count, max(ingested_at) AS last_ingested_at
    FROM (SELECT *, temperature_celsius AS t, relative_humidity_pct AS h FROM {{silver_hourly}})
    GROUP BY ALL)
