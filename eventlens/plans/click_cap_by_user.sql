-- Clicks numbered per user, province, ad and UTC day in arrival order, under a cap of 100.
WITH clicks AS (
  SELECT DISTINCT seq, user_id, province, ad_id, CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day FROM ad_clicks
  WHERE user_id IS NOT NULL AND province IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, province, ad_id, day ORDER BY seq) AS click_no FROM clicks
)
SELECT *, CASE WHEN click_no < 100 THEN 'pass' WHEN click_no = 100 THEN 'alert' ELSE 'blocked' END AS status FROM numbered
