-- The relation `texts` with the JSON object in its `content` parsed and its types judged.
SELECT *,
       doc IS NOT NULL
       AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                        [json_type(doc, '$.latitude'), json_type(doc, '$.longitude')]
                        || json_type(doc, '$.hourly.temperature_2m[*]')
                        || json_type(doc, '$.hourly.relative_humidity_2m[*]'))
       AND list_has_all(['NULL', 'OBJECT'], [json_type(doc, '$.hourly')])
       AND list_has_all(['NULL', 'ARRAY'],
                        json_type(doc, ['$.hourly.time', '$.hourly.temperature_2m',
                                        '$.hourly.relative_humidity_2m']))
       AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.hourly.time[*]')) AS well_typed,
       doc ->> '$.hourly.time[*]' AS times,
       TRY_CAST(doc ->> '$.hourly.temperature_2m[*]' AS DOUBLE[]) AS temperatures,
       TRY_CAST(doc ->> '$.hourly.relative_humidity_2m[*]' AS DOUBLE[]) AS humidities
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'OBJECT'
                     THEN TRY_CAST(content AS JSON) END AS doc
      FROM texts)
