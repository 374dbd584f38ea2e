SELECT DISTINCT ON (city, recorded_at) *
FROM {{usable_readings}}
ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
         temperature_celsius DESC, relative_humidity_pct DESC,
         latitude DESC NULLS LAST, longitude DESC NULLS LAST
