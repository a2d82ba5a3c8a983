-- On every second reading per sensor, the height sum of the last three readings or fewer.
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
), n AS (
  SELECT *, row_number() OVER w AS rn, sum(height) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3
  FROM v WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
)
SELECT sensor_id, rn // 2 AS emit_no, seq AS last_seq, s3::BIGINT AS height_sum FROM n WHERE rn % 2 = 0
