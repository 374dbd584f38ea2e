SELECT *
FROM {{landed_documents}} JOIN cities USING (city)
WHERE well_typed
