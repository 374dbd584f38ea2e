WITH newest AS (
    SELECT DISTINCT ON (city, recorded_at) *
    FROM {{parsed_bronze}}
    WHERE recorded_at IS NOT NULL
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
             if(isfinite(temperature_2m), temperature_2m, NULL) DESC NULLS LAST,
             if(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) DESC NULLS LAST)
SELECT newest.city, newest.recorded_at, newest.ingested_at AS newest_ingested_at,
       if(kept.recorded_at IS NULL, 'lost', 'fallback') AS outcome,
       temperature_celsius, relative_humidity_pct, kept.ingested_at AS kept_ingested_at
FROM newest
LEFT JOIN {{silver_hourly}} AS kept
    ON kept.city IS NOT DISTINCT FROM newest.city AND kept.recorded_at = newest.recorded_at
WHERE NOT complete
