-- Exact distinct users per clock hour over all behaviours.
SELECT floor(ts_s / 3600)::BIGINT * 3600 AS window_start, floor(ts_s / 3600)::BIGINT * 3600 + 3600 AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL GROUP BY ALL
