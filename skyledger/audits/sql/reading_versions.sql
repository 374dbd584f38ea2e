WITH loads AS (
    SELECT DISTINCT ON (city, recorded_at, ingested_at) *
    FROM {{usable_readings}}
    WHERE city IS NOT NULL AND ingested_at IS NOT NULL
    ORDER BY source_file DESC NULLS LAST, temperature_celsius DESC, relative_humidity_pct DESC),
changes AS (
    FROM loads
    QUALIFY [temperature_celsius, relative_humidity_pct] IS DISTINCT FROM
            lag([temperature_celsius, relative_humidity_pct])
                OVER (PARTITION BY city, recorded_at ORDER BY ingested_at))
SELECT city, recorded_at, row_number() OVER by_load AS version_no,
       temperature_celsius, relative_humidity_pct,
       ingested_at AS valid_from, lead(ingested_at) OVER by_load AS valid_to
FROM changes
WINDOW by_load AS (PARTITION BY city, recorded_at ORDER BY ingested_at)
