WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY recorded_at)
              - row_number() OVER (PARTITION BY city, latitude, longitude
                                   ORDER BY recorded_at) AS run
    FROM {{silver_hourly}}
    WHERE city IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)),
runs AS (
    SELECT city, min(recorded_at) AS first_at, max(recorded_at) AS last_at, latitude, longitude,
           count(*) AS readings
    FROM numbered GROUP BY city, latitude, longitude, run)
SELECT runs.*,
       2 * 6371 * asin(sqrt(sin(radians(runs.latitude - home.latitude) / 2) ^ 2
                            + cos(radians(runs.latitude)) * cos(radians(home.latitude))
                              * sin(radians(runs.longitude - home.longitude) / 2) ^ 2)) AS offset_km
FROM runs LEFT JOIN cities AS home USING (city)
