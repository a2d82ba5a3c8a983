-- Visits of each user: a new one starts after more than 30 minutes of silence.
WITH events AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts_s FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), opened AS (
  SELECT *, coalesce(ts_s - lag(ts_s) OVER w > 1800, true)::int AS opens FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, seq)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_s, seq ROWS UNBOUNDED PRECEDING) AS visit FROM opened
)
SELECT user_id, min(ts_s) AS session_start, max(ts_s) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, visit
