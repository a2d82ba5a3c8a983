-- One row per user over four feeds.
WITH shop AS (SELECT DISTINCT seq, user_id, category_id, behavior, ts_s FROM user_behavior WHERE user_id IS NOT NULL),
ads AS (SELECT DISTINCT seq, user_id, ts_s FROM ad_clicks WHERE user_id IS NOT NULL),
signins AS (SELECT DISTINCT seq, user_id, event_type, ts_s FROM login_events WHERE user_id IS NOT NULL),
promo AS (SELECT DISTINCT seq, user_id, behavior, channel, ts_ms FROM marketing_events WHERE user_id IS NOT NULL),
times AS (
  SELECT user_id, ts_s FROM shop UNION ALL SELECT user_id, ts_s FROM ads UNION ALL SELECT user_id, ts_s FROM signins
  UNION ALL SELECT user_id, floor(ts_ms / 1000)::BIGINT FROM promo
), users AS (
  SELECT user_id, max(ts_s) AS last_active_s FROM times GROUP BY user_id
), bought AS (
  SELECT user_id, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases,
    max(ts_s) FILTER (behavior = 'buy') AS last_purchase_s
  FROM shop GROUP BY user_id
), liked AS (
  SELECT user_id, category_id AS top_category FROM shop WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
), installed AS (
  SELECT user_id, channel FROM promo WHERE behavior = 'install' AND channel IS NOT NULL AND ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) = 1
)
SELECT user_id, last_active_s, coalesce(views, 0) AS views, coalesce(purchases, 0) AS purchases, last_purchase_s, top_category,
  (SELECT count(*) FROM ads WHERE ads.user_id = users.user_id) AS ad_clicks,
  (SELECT count(*) FROM signins WHERE signins.user_id = users.user_id AND event_type = 'fail') AS failed_logins, channel
FROM users LEFT JOIN bought USING (user_id) LEFT JOIN liked USING (user_id) LEFT JOIN installed USING (user_id)
