-- Access-log lines that cannot be parsed, with the reason.
WITH p AS (
  SELECT seq, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log
), t AS (
  SELECT seq, line, f, len(f) AS n,
         regexp_extract(f[4], '^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$',
                        ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS x
  FROM p
), q AS (
  SELECT seq, line, f, n,
         CASE WHEN x.d <> '' THEN try_cast(format('{:04d}-{}-{} {}:{}:{}',
              CASE WHEN length(x.y) = 2 THEN 2000 + CAST(x.y AS INTEGER) ELSE CAST(x.y AS INTEGER) END,
              x.m, x.d, x.hh, x.mi, x.ss) AS TIMESTAMP) END AS ts
  FROM t
), parsed AS (
  SELECT seq, line, f, ts,
         CASE WHEN n < 7 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM q
)
SELECT DISTINCT seq, line, reason FROM parsed WHERE reason IS NOT NULL
