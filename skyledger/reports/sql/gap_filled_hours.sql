WITH series AS (
    SELECT city, recorded_at, temperature_celsius AS t, relative_humidity_pct AS h,
           lead(temperature_celsius) OVER by_time AS next_t,
           lead(relative_humidity_pct) OVER by_time AS next_h,
           date_diff('hour', recorded_at, lead(recorded_at) OVER by_time) AS span
    FROM {{silver_hourly}}
    WHERE city IS NOT NULL AND minute(recorded_at) = 0
    WINDOW by_time AS (PARTITION BY city ORDER BY recorded_at))
SELECT city, recorded_at, t AS temperature_celsius, h AS relative_humidity_pct, false AS filled
FROM series
UNION ALL
SELECT city, recorded_at + to_hours(step),
       (t * (span - step) + next_t * step) / span, (h * (span - step) + next_h * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM series WHERE span BETWEEN 2 AND 7)
