-- Complete shop clicks, one per offset, with the epoch time as a UTC timestamp.
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, make_timestamp(ts_s * 1000000) AS ts
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts_s IS NOT NULL
