-- Each purchase credited to the buyer's latest ad click of the 24 hours before, summed per ad.
WITH clicks AS (
  SELECT DISTINCT seq, user_id, ad_id, ts_s FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), bought AS (
  SELECT DISTINCT seq, user_id, ts_s FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts_s IS NOT NULL
), credited AS (
  SELECT b.seq, b.user_id, c.ad_id FROM bought b JOIN clicks c ON c.user_id = b.user_id AND b.ts_s - c.ts_s BETWEEN 0 AND 86400
  QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts_s DESC, c.seq DESC) = 1
), sales AS (
  SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id
)
SELECT ad_id, clicks, clickers, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers FROM clicks GROUP BY ad_id) LEFT JOIN sales USING (ad_id)
