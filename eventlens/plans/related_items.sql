-- Items viewed by the same user on the same UTC day, the ten most frequent for each.
WITH seen AS (
  SELECT DISTINCT user_id, floor(ts_s / 86400) AS day, item_id FROM user_behavior
  WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
), pairs AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS together
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY together DESC, related_item_id) AS rank, related_item_id, together
FROM pairs QUALIFY rank <= 10
