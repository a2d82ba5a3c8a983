-- Distinct users of every one-hour window sliding by five minutes, each event fanned out to its twelve windows.
SELECT window_start, window_start + 3600 AS window_end, count(DISTINCT user_id) AS uv
FROM (
  SELECT user_id, ts_s - ((ts_s % 300) + 300) % 300 - 300 * unnest(range(12)) AS window_start
  FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
)
GROUP BY window_start
