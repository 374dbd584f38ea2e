-- Whole metres between every two cities with a finite position.
WITH placed AS MATERIALIZED (FROM cities WHERE isfinite(latitude) AND isfinite(longitude))
SELECT a.city, b.city AS neighbour,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(a.latitude - b.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(a.longitude - b.longitude) / 2) ^ 2)))) AS metres
FROM placed AS a JOIN placed AS b ON a.city <> b.city
