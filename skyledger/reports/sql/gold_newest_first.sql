SELECT row_number() OVER (ORDER BY weather_date DESC, city NULLS LAST,
                                   latitude NULLS LAST, longitude NULLS LAST) AS row_no, *
FROM {{gold_daily}}
