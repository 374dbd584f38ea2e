SELECT *, strftime(weather_date, '%Y-%m') AS report_month FROM {{gold_daily}}
