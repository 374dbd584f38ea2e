FROM {{gold_daily}} SEMI JOIN cities USING (city)
