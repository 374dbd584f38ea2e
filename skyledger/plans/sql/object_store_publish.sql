WITH publications AS (
    SELECT batch_date, (row_number() OVER (ORDER BY batch_date NULLS FIRST) - 1)::INT AS number
    FROM (SELECT batch_date FROM raw_weather_arrivals UNION SELECT NULL)),
loads AS (FROM raw_weather_hourly UNION ALL BY NAME FROM raw_weather_arrivals),
-- Each publication's bronze, told apart by putting its number into the city.
stacked AS (
    SELECT loads.* REPLACE ({'number': number, 'name': city} AS city)
    FROM loads JOIN publications
        ON loads.batch_date IS NULL OR loads.batch_date <= publications.batch_date),
days AS (WITH raw_weather_hourly AS (FROM stacked) FROM {{gold_daily}})
SELECT number AS publication_no, batch_date,
       (SELECT count(*) FROM stacked WHERE stacked.city.number = publications.number)
           AS bronze_rows,
       count(record_count) AS gold_rows, coalesce(sum(record_count), 0)::BIGINT AS gold_records,
       max(last_ingested_at) AS last_ingested_at
FROM publications LEFT JOIN days ON days.city.number = number
GROUP BY number, batch_date
