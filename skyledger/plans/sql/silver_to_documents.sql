SELECT city, weather_date, latitude, longitude,
       list(strftime(recorded_at, '%Y-%m-%dT%H:%M') ORDER BY recorded_at) AS times,
       list(temperature_celsius ORDER BY recorded_at) AS temperatures,
       list(relative_humidity_pct ORDER BY recorded_at) AS humidities
FROM (SELECT * REPLACE (if(isfinite(latitude), latitude, NULL) AS latitude,
                        if(isfinite(longitude), longitude, NULL) AS longitude)
      FROM {{silver_hourly}})
WHERE city IS NOT NULL
GROUP BY ALL
