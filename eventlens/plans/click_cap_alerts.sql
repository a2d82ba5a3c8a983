-- The hundredth click of every province, ad and UTC day, with the day's total.
WITH ev AS (
  SELECT DISTINCT seq, user_id, province, ad_id, ts_s FROM ad_clicks
  WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), n AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS day,
         row_number() OVER (PARTITION BY province, ad_id, floor(ts_s / 86400) ORDER BY seq) AS click_no,
         count(*) OVER (PARTITION BY province, ad_id, floor(ts_s / 86400)) AS clicks_that_day
  FROM ev
)
SELECT province, ad_id, day, seq, user_id, ts_s, clicks_that_day FROM n WHERE click_no = 100
