-- All readings per sensor in ten-second arrival-time windows, in offset order.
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
), w AS (
  SELECT *, (epoch_us(arrival_ts) // 10000000) * 10000000 AS start_us FROM v
)
SELECT sensor_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 10000000) AS window_end,
       list({'seq': seq, 'ts_s': ts_s, 'height': height} ORDER BY seq) AS readings
FROM w GROUP BY sensor_id, start_us
