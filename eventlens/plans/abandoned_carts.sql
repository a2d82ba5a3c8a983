-- Cart events without a purchase of the same product by the same user at that time or later.
WITH events AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts_s FROM user_behavior
  WHERE behavior IN ('cart', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT user_id, item_id, min(ts_s) AS first_cart_ts_s, max(ts_s) AS last_cart_ts_s, count(*) AS carts
FROM events c
WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM events b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts_s >= c.ts_s
)
GROUP BY user_id, item_id
