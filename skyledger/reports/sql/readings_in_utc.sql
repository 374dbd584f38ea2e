WITH raw_weather_hourly AS (SELECT *, NULL::TIMESTAMPTZ AS ingested_at
                            FROM {{flattened_documents}}),
offsets AS (
    SELECT file_path AS source_file,
           TRY_CAST(doc ->> '$.utc_offset_seconds' AS INT) AS utc_offset_seconds
    FROM {{landed_documents}}
    WHERE json_type(doc, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
      AND utc_offset_seconds BETWEEN -64800 AND 64800)
SELECT city, recorded_at, utc_offset_seconds,
       (recorded_at - to_seconds(utc_offset_seconds)) AT TIME ZONE 'UTC' AS recorded_utc,
       temperature_celsius, relative_humidity_pct
FROM {{silver_hourly}} LEFT JOIN offsets USING (source_file)
