-- Page views, exact visitors and bitmap visitors per clock hour.
WITH v AS (
  SELECT floor(ts_s / 3600)::BIGINT * 3600 AS window_start, seq, behavior, user_id,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                     lambda acc, x: (acc * 25 + x) % 536870912, 0::BIGINT) AS slot
  FROM user_behavior WHERE ts_s IS NOT NULL
)
SELECT window_start, window_start + 3600 AS window_end,
       count(DISTINCT CASE WHEN behavior = 'pv' THEN seq END) AS pv,
       count(DISTINCT user_id) AS uv, count(DISTINCT slot) AS uv_slots
FROM v GROUP BY ALL
