-- Complete ad clicks, one per offset, with the epoch time as a UTC timestamp.
SELECT DISTINCT seq, user_id, ad_id, province, city, make_timestamp(ts_s * 1000000) AS ts
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL AND ts_s IS NOT NULL
