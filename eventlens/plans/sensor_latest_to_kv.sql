-- Final content of the 'sensor' hash: every distinct line as field and value.
SELECT DISTINCT 'sensor' AS hash_key, line AS field, line AS value FROM sensor_lines
