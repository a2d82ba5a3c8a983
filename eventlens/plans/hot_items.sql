-- Top three viewed items per one-hour window sliding by five minutes (direct window fan-out).
WITH ev AS (
  SELECT DISTINCT seq, item_id, ts_s FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
), c AS (
  SELECT (floor(ts_s / 300)::BIGINT - i) * 300 + 3600 AS window_end, item_id, count(*) AS clicks
  FROM ev, range(0, 12) t(i) GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY clicks DESC, item_id) AS rank, item_id, clicks
FROM c QUALIFY rank <= 3
