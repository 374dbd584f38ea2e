WITH series AS (
    SELECT *, temperature_celsius::DECIMAL(28, 9) AS t
    FROM {{silver_hourly}} WHERE city IS NOT NULL AND minute(recorded_at) = 0)
SELECT s.city, 'spike' AS kind, s.recorded_at AS first_at, s.recorded_at AS last_at,
       1::BIGINT AS readings, s.temperature_celsius
FROM series AS s
JOIN series AS a ON a.city = s.city AND a.recorded_at = s.recorded_at - INTERVAL 1 HOUR
JOIN series AS b ON b.city = s.city AND b.recorded_at = s.recorded_at + INTERVAL 1 HOUR
WHERE s.t > greatest(a.t, b.t) + 8 OR s.t < least(a.t, b.t) - 8
UNION ALL
SELECT city, 'flatline', min(recorded_at), max(recorded_at), count(*), temperature_celsius
FROM (SELECT *, recorded_at - INTERVAL 1 HOUR * row_number() OVER (
                    PARTITION BY city, temperature_celsius, relative_humidity_pct
                    ORDER BY recorded_at) AS run
      FROM series)
GROUP BY city, temperature_celsius, relative_humidity_pct, run
HAVING count(*) >= 6
