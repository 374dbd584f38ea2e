FROM (VALUES
    ('bronze', 'weather_raw', 'raw_weather_hourly', 'table',
     'city,latitude,longitude,time,temperature_2m,relative_humidity_2m,ingested_at,source_file',
     (SELECT count(*) FROM raw_weather_hourly)),
    ('silver', 'weather_staging', 'stg_weather_hourly', 'view',
     'city,latitude,longitude,recorded_at,temperature_celsius,relative_humidity_pct,'
     || 'ingested_at,source_file,weather_date,weather_hour',
     (SELECT count(*) FROM {{silver_hourly}})),
    ('gold', 'weather_marts', 'mart_weather_daily', 'table',
     'city,weather_date,latitude,longitude,min_temp_celsius,max_temp_celsius,avg_temp_celsius,'
     || 'min_humidity_pct,max_humidity_pct,avg_humidity_pct,record_count,last_ingested_at',
     (SELECT count(*) FROM {{gold_daily}}))
) AS layers(layer, database_name, relation_name, kind, column_names, row_count)
