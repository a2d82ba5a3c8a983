-- Distinct one-hash bitmap slots (fold h*25 + code over the decimal id, low 29 bits) per clock hour.
WITH v AS (
  SELECT floor(ts_s / 3600)::BIGINT * 3600 AS window_start,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                     lambda acc, x: (acc * 25 + x) % 536870912, 0::BIGINT) AS slot
  FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT window_start, window_start + 3600 AS window_end, count(DISTINCT slot) AS uv_slots FROM v GROUP BY ALL
