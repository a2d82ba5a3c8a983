-- Page views of every item in every one-hour window sliding by five minutes.
WITH ev AS (
  SELECT DISTINCT seq, item_id, ts_s FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT (floor(ts_s / 300)::BIGINT - i) * 300 AS window_start, (floor(ts_s / 300)::BIGINT - i) * 300 + 3600 AS window_end,
       item_id, count(DISTINCT seq) AS clicks
FROM ev, range(0, 12) t(i) GROUP BY ALL
