-- Runs of readings that go five seconds without a flat or falling reading.
WITH p AS (
  SELECT seq, arrival_ts, line, string_split(line, ',') AS f FROM sensor_lines
), r AS (
  SELECT seq, arrival_ts, line, len(f) AS n, f[1] AS sensor_id, f[2] AS t, f[3] AS h,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS ts_s,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS height
  FROM p
), checked AS (
  SELECT *, CASE WHEN n <> 3 THEN 'field_count' WHEN sensor_id = '' THEN 'empty_id'
                 WHEN ts_s IS NULL THEN 'bad_time' WHEN height IS NULL THEN 'bad_height' END AS reason
  FROM r
), v AS (
  SELECT DISTINCT seq, arrival_ts, sensor_id, ts_s, height FROM checked WHERE reason IS NULL
), s AS (
  SELECT *, lag(height) OVER (PARTITION BY sensor_id ORDER BY ts_s, seq) AS prev_height FROM v
), starts AS (
  SELECT * FROM s WHERE prev_height IS NULL OR height <= prev_height
), n AS (
  SELECT *, lead(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s, seq) AS next_start FROM starts
)
SELECT sensor_id, seq AS run_start_seq, ts_s AS run_start, ts_s + 5 AS alarm_ts
FROM n WHERE next_start IS NULL OR next_start > ts_s + 5
