-- After every token in (line_id, pos) order, that word's total so far.
WITH t AS (
  SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM text_lines
), tok AS (
  SELECT line_id, unnest(f) AS word, unnest(range(0, len(f))) AS pos FROM t
)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count FROM tok
