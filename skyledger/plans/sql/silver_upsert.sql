SELECT merged.*,
       CASE WHEN started.recorded_at IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM started THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (WITH raw_weather_hourly AS {{history_with_arrivals}} FROM {{silver_hourly}}) AS merged
LEFT JOIN {{silver_hourly}} AS started
    ON merged.city IS NOT DISTINCT FROM started.city AND merged.recorded_at = started.recorded_at
