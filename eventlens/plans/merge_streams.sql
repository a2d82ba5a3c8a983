-- Shop clicks and marketing events as one activity stream, each deduplicated on its own offsets.
SELECT 'shop' AS source, seq, user_id, behavior AS activity, ts_s * 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM user_behavior)
UNION ALL
SELECT 'marketing' AS source, seq, user_id, behavior AS activity, ts_ms
FROM (SELECT DISTINCT * FROM marketing_events)
