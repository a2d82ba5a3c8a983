-- Successes after at least two failures, with no success and no gap above two seconds in between.
WITH a AS (
  SELECT DISTINCT user_id, seq, ts_s, ip, event_type FROM login_events
  WHERE event_type IN ('fail', 'success') AND user_id IS NOT NULL AND ts_s IS NOT NULL
), marked AS (
  SELECT *, coalesce(lag(event_type) OVER w = 'success' OR ts_s - lag(ts_s) OVER w > 2, true)::int AS starts
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, seq)
), bursts AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_s, seq ROWS UNBOUNDED PRECEDING) AS burst FROM marked
), counted AS (
  SELECT *, count(*) OVER w - 1 AS failures, min(ts_s) OVER w AS first_fail_ts_s
  FROM bursts WINDOW w AS (PARTITION BY user_id, burst ORDER BY ts_s, seq ROWS UNBOUNDED PRECEDING)
)
SELECT user_id, seq, ts_s, ip, failures, first_fail_ts_s FROM counted WHERE event_type = 'success' AND failures >= 2
