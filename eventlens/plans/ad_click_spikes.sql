-- Hours with at least 100 clicks and three times the mean of the 24 hours before.
WITH clicks AS (
  SELECT DISTINCT seq, user_id, province, ad_id, ts_s FROM ad_clicks WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), hours AS (
  SELECT province, ad_id, floor(ts_s / 3600)::BIGINT * 3600 AS hour_start, count(*) AS clicks, count(DISTINCT user_id) AS clickers
  FROM clicks GROUP BY ALL
), compared AS (
  SELECT h.*, (SELECT min(hour_start) FROM hours f WHERE f.province = h.province AND f.ad_id = h.ad_id) AS first_hour,
    coalesce((SELECT sum(clicks)::BIGINT FROM hours p WHERE p.province = h.province AND p.ad_id = h.ad_id
              AND p.hour_start >= h.hour_start - 86400 AND p.hour_start < h.hour_start), 0) AS before
  FROM hours h
)
SELECT province, ad_id, hour_start, clicks, before / 24 AS usual, clickers
FROM compared WHERE clicks >= 100 AND clicks * 24 >= before * 3 AND hour_start >= first_hour + 86400
