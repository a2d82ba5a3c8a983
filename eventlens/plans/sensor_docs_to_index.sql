-- One search document per offset in index 'ws', type 'readingData'.
SELECT DISTINCT seq AS doc_id, 'ws' AS index_name, 'readingData' AS doc_type, 'WaterSensor(' || line || ',1,1)' AS data
FROM sensor_lines
