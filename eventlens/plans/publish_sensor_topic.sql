-- One keyless message per offset: the sensor line as stored.
SELECT DISTINCT seq, line AS value FROM sensor_lines
