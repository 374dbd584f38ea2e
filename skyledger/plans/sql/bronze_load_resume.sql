SELECT *
FROM {{flattened_documents}} AS flat
ANTI JOIN raw_weather_hourly AS loaded
    ON flat.source_file = loaded.source_file AND flat."time" IS NOT DISTINCT FROM loaded."time"
