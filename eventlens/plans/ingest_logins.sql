-- Complete sign-in attempts, one per offset, with the epoch time as a UTC timestamp.
SELECT DISTINCT seq, user_id, ip, event_type, make_timestamp(ts_s * 1000000) AS ts
FROM login_events
WHERE user_id IS NOT NULL AND ip IS NOT NULL AND event_type IS NOT NULL AND ts_s IS NOT NULL
