WITH hours AS (
    SELECT *, doc -> ('$.hourly.cloud_cover[' || (i - 1) || ']') AS cloud
    FROM (SELECT *, unnest(generate_series(1, len(times))) AS i FROM {{loadable_documents}})),
widened AS (
    FROM raw_weather_hourly
    UNION ALL BY NAME
    SELECT city,
           if(json_exists(doc, '$.latitude'), (doc ->> '$.latitude')::DOUBLE, latitude) AS latitude,
           if(json_exists(doc, '$.longitude'), (doc ->> '$.longitude')::DOUBLE, longitude)
               AS longitude,
           times[i] AS "time", temperatures[i] AS temperature_2m,
           humidities[i] AS relative_humidity_2m,
           landed_at AS ingested_at, file_path AS source_file,
           CASE WHEN json_type(cloud) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cloud::DOUBLE END
               AS cloud_cover
    FROM hours),
winners AS (
    SELECT DISTINCT ON (city, recorded_at) *
    FROM (WITH raw_weather_hourly AS (FROM widened) FROM {{parsed_bronze}})
    WHERE complete AND recorded_at IS NOT NULL
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, temperature_2m DESC,
             relative_humidity_2m DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             cloud_cover DESC NULLS LAST),
clouds AS (
    SELECT city, recorded_at::DATE AS weather_date, latitude, longitude,
           min(cloud_cover) AS low, max(cloud_cover) AS high, count(cloud_cover) AS n,
           sum(round(cloud_cover * 10000)::HUGEINT) AS total
    FROM winners GROUP BY ALL)
SELECT g.*, low AS min_cloud_pct, high AS max_cloud_pct,
       sign(total) * ((2 * abs(total) + 100 * n) // (200 * n)) / 100 AS avg_cloud_pct,
       n AS cloud_count
FROM (WITH raw_weather_hourly AS (FROM widened) FROM {{gold_daily}}) AS g
JOIN clouds AS c ON g.city IS NOT DISTINCT FROM c.city AND g.weather_date = c.weather_date
    AND g.latitude IS NOT DISTINCT FROM c.latitude AND g.longitude IS NOT DISTINCT FROM c.longitude
