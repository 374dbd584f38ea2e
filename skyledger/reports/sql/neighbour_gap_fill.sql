WITH RECURSIVE linked AS (FROM {{city_distances}} WHERE metres <= 25000),
valued(city, weather_date, fill_round, donors, mean_temp) USING KEY (city, weather_date) AS (
    SELECT city, weather_date, 0, 0::BIGINT, mean_temp FROM {{city_day_figures}}
    UNION ALL
    SELECT neighbour, donor.weather_date, max(donor.fill_round) + 1, count(*), avg(donor.mean_temp)
    FROM recurring.valued AS donor
    JOIN linked USING (city)
    ANTI JOIN recurring.valued AS own
        ON own.city = neighbour AND own.weather_date = donor.weather_date
    GROUP BY neighbour, donor.weather_date)
FROM valued WHERE fill_round > 0
