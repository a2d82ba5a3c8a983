-- One user(id, name, age) row per offset, with constant id 1 and age 10.
SELECT CAST(1 AS INTEGER) AS id, line AS name, CAST(10 AS INTEGER) AS age
FROM (SELECT DISTINCT seq, line FROM sensor_lines)
