-- Complete marketing events, one per offset, with the epoch milliseconds as a UTC timestamp.
SELECT DISTINCT seq, user_id, behavior, channel, make_timestamp(ts_ms * 1000) AS ts
FROM marketing_events
WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND ts_ms IS NOT NULL
