WITH landed AS (SELECT DISTINCT city, logical_date
                FROM {{landed_documents}} JOIN cities USING (city)),
expected AS (SELECT DISTINCT city, logical_date FROM cities, load_runs)
SELECT city, logical_date,
       (SELECT max(l.logical_date) FROM landed AS l
        WHERE l.city = expected.city
          AND l.logical_date < expected.logical_date) AS last_landed_date,
       logical_date NOT IN (SELECT logical_date FROM landed) AS whole_date_missing
FROM expected ANTI JOIN landed USING (city, logical_date)
