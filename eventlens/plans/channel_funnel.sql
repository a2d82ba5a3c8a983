-- Users per channel that clicked, then downloaded, then installed, looking at every combination.
WITH e AS (
  SELECT DISTINCT channel, user_id, behavior, ts_ms FROM marketing_events
  WHERE channel IS NOT NULL AND user_id IS NOT NULL AND behavior IS NOT NULL AND ts_ms IS NOT NULL
), downloads AS (
  SELECT DISTINCT d.* FROM e d JOIN e c ON c.channel = d.channel AND c.user_id = d.user_id AND c.behavior = 'click' AND c.ts_ms <= d.ts_ms
  WHERE d.behavior = 'download'
), installs AS (
  SELECT DISTINCT i.channel, i.user_id FROM e i JOIN downloads d ON d.channel = i.channel AND d.user_id = i.user_id AND d.ts_ms <= i.ts_ms
  WHERE i.behavior = 'install'
)
SELECT channel, count(DISTINCT user_id) FILTER (WHERE behavior = 'click') AS clicked,
  (SELECT count(DISTINCT user_id) FROM downloads d WHERE d.channel = e.channel) AS downloaded,
  (SELECT count(*) FROM installs i WHERE i.channel = e.channel) AS installed
FROM e GROUP BY channel
