-- Moves from page to page by the same address, at most 30 minutes apart.
WITH p AS (
  SELECT seq, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log
), t AS (
  SELECT seq, f, regexp_extract(f[4], '^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$',
                                ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS x
  FROM p WHERE len(f) >= 7
), q AS (
  SELECT DISTINCT seq, f[1] AS ip, string_split(f[7], '?')[1] AS page,
         CASE WHEN x.d <> '' THEN try_cast(format('{:04d}-{}-{} {}:{}:{}',
              CASE WHEN length(x.y) = 2 THEN 2000 + CAST(x.y AS INTEGER) ELSE CAST(x.y AS INTEGER) END,
              x.m, x.d, x.hh, x.mi, x.ss) AS TIMESTAMP) END AS ts
  FROM t
), followed AS (
  SELECT ip, page, lead(page) OVER w AS next_page, epoch(lead(ts) OVER w) - epoch(ts) AS gap
  FROM q WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
)
SELECT page, next_page, count(*) AS moves, count(DISTINCT ip) AS visitors FROM followed WHERE gap <= 1800 GROUP BY page, next_page
