WITH places AS (SELECT 'adm1' AS layer_name, x, y FROM latest_detections)
SELECT * FROM latest_detections LEFT JOIN {{containing_features}} USING (x, y)
