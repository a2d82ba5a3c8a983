-- Occurrences of every token: trailing spaces removed, then split on each single space.
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines)
GROUP BY word
