-- Top three items per category and one-hour window sliding by five minutes.
WITH views AS (
  SELECT DISTINCT seq, category_id, item_id, ts_s FROM user_behavior
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
), counts AS (
  SELECT window_start + 3600 AS window_end, category_id, item_id, count(*) AS clicks
  FROM (SELECT category_id, item_id, ts_s - ((ts_s % 300) + 300) % 300 - 300 * unnest(range(12)) AS window_start FROM views)
  GROUP BY ALL
)
SELECT window_end, category_id, row_number() OVER best AS rank, item_id, clicks
FROM counts WINDOW best AS (PARTITION BY window_end, category_id ORDER BY clicks DESC, item_id)
QUALIFY rank <= 3
