WITH arrived AS (WITH raw_weather_hourly AS (FROM raw_weather_arrivals) FROM {{usable_readings}})
SELECT *,
       EXISTS (FROM arrived WHERE arrived.city IS NOT DISTINCT FROM gold.city
                              AND arrived.weather_date = gold.weather_date) AS refreshed
FROM (WITH raw_weather_hourly AS {{history_with_arrivals}} FROM {{gold_daily}}) AS gold
