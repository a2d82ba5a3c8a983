-- Kept readings per sensor and five-second event-time window, allowing three seconds of disorder.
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
), labels AS (
  SELECT *, floor(ts_s / 5)::BIGINT * 5 AS window_start,
         CASE WHEN m IS NULL OR m - 3000 < (floor(ts_s / 5)::BIGINT * 5 + 5) * 1000 - 1 THEN 'on_time'
              WHEN m - 3000 < (floor(ts_s / 5)::BIGINT * 5 + 5) * 1000 - 1 + 0 THEN 'late'
              ELSE 'dropped' END AS label
  FROM (SELECT *, max(ts_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM v)
)
SELECT sensor_id, window_start, window_start + 5 AS window_end,
       list({'seq': seq, 'ts_s': ts_s, 'height': height} ORDER BY seq) AS readings
FROM labels WHERE label = 'on_time' GROUP BY sensor_id, window_start
