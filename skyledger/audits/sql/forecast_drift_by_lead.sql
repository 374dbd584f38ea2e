WITH forecasts AS (
    SELECT DISTINCT city, recorded_at, ingested_at, temperature_celsius, relative_humidity_pct,
           (weather_date - (ingested_at AT TIME ZONE 'UTC')::DATE)::INT AS lead_days
    FROM {{usable_readings}}
    WHERE lead_days >= 1)
SELECT lead_days, count(*) AS pairs,
       avg(f.temperature_celsius - s.temperature_celsius) AS temp_bias,
       avg(abs(f.temperature_celsius - s.temperature_celsius)) AS temp_mae,
       sqrt(avg((f.temperature_celsius - s.temperature_celsius) ^ 2)) AS temp_rmse,
       avg(abs(f.relative_humidity_pct - s.relative_humidity_pct)) AS humidity_mae
FROM forecasts AS f JOIN {{silver_hourly}} AS s USING (city, recorded_at)
WHERE s.weather_date <= (s.ingested_at AT TIME ZONE 'UTC')::DATE
GROUP BY lead_days
