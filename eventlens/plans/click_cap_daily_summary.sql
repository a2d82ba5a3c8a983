-- Passed, alerted and blocked clicks per province, ad and UTC day.
WITH ev AS (
  SELECT DISTINCT seq, province, ad_id, ts_s FROM ad_clicks
  WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), n AS (
  SELECT province, ad_id, DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS day,
         row_number() OVER (PARTITION BY province, ad_id, floor(ts_s / 86400) ORDER BY seq) AS click_no
  FROM ev
)
SELECT province, ad_id, day, count(*) AS clicks,
       count(*) FILTER (WHERE click_no < 100) AS passed,
       count(*) FILTER (WHERE click_no = 100) AS alerted,
       count(*) FILTER (WHERE click_no > 100) AS blocked
FROM n GROUP BY ALL
