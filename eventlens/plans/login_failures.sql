-- Failures at most two seconds after the same user's previous failure, ordered by (ts_s, seq).
WITH f AS (
  SELECT DISTINCT user_id, seq, ts_s FROM login_events
  WHERE event_type = 'fail' AND user_id IS NOT NULL AND ts_s IS NOT NULL
), p AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(ts_s) OVER w AS prev_ts_s
  FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, seq)
)
SELECT user_id, seq, ts_s, prev_seq, prev_ts_s, ts_s - prev_ts_s AS gap_s
FROM p WHERE prev_seq IS NOT NULL AND ts_s - prev_ts_s <= 2
