WITH places AS (SELECT 'adm1' AS layer_name, x, y FROM latest_events)
SELECT * FROM latest_events LEFT JOIN {{containing_features}} USING (x, y)
