-- Daily click cap per province and ad in arrival order: 1-99 pass, 100 alerts, above is blocked.
WITH ev AS (
  SELECT DISTINCT seq, user_id, province, ad_id, ts_s FROM ad_clicks
  WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), n AS (
  SELECT seq, user_id, province, ad_id, DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS day,
         row_number() OVER (PARTITION BY province, ad_id, floor(ts_s / 86400) ORDER BY seq) AS click_no
  FROM ev
)
SELECT seq, user_id, province, ad_id, day, click_no,
       CASE WHEN click_no < 100 THEN 'pass' WHEN click_no = 100 THEN 'alert' ELSE 'blocked' END AS status
FROM n
