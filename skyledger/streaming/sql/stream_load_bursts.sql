WITH loads AS (
    SELECT city, ingested_at, count(*) AS copies,
           epoch_us(ingested_at)
           - lag(epoch_us(ingested_at)) OVER (PARTITION BY city ORDER BY ingested_at) AS pause
    FROM raw_weather_arrivals
    WHERE city IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY city, ingested_at)
SELECT city, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
       sum(copies)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (pause > 600000000)
                OVER (PARTITION BY city ORDER BY ingested_at) AS run
      FROM loads)
GROUP BY city, run
HAVING count(*) >= 2
