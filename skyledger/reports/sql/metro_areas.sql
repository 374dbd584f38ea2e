WITH RECURSIVE linked AS (FROM {{city_distances}} WHERE metres <= 25000),
reach(origin, city) AS (
    SELECT city, city FROM cities
    UNION
    SELECT origin, neighbour FROM reach JOIN linked USING (city))
SELECT origin AS city, min(reach.city) AS area, count(*) AS area_size,
       (SELECT count(*) FROM linked WHERE linked.city = origin) AS links
FROM reach
GROUP BY origin
