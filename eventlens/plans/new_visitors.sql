-- Per hour and occupied bitmap slot, the row with the smallest offset.
WITH v AS (
  SELECT floor(ts_s / 3600)::BIGINT * 3600 AS window_start, seq, user_id,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                     lambda acc, x: (acc * 25 + x) % 536870912, 0::BIGINT) AS slot
  FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT window_start, window_start + 3600 AS window_end, slot, arg_min(user_id, seq) AS user_id, min(seq) AS first_seq
FROM v GROUP BY window_start, slot
