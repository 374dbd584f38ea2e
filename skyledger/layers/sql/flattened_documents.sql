-- The bronze rows of all loadable files, without the load clock.
SELECT city,
       if(json_exists(doc, '$.latitude'), (doc ->> '$.latitude')::DOUBLE, latitude) AS latitude,
       if(json_exists(doc, '$.longitude'), (doc ->> '$.longitude')::DOUBLE, longitude) AS longitude,
       times[i] AS "time", temperatures[i] AS temperature_2m, humidities[i] AS relative_humidity_2m,
       file_path AS source_file
FROM (SELECT *, unnest(generate_series(1, len(times))) AS i FROM {{loadable_documents}})
