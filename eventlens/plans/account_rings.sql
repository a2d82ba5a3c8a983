-- Accounts that reach each other over addresses from which both signed in.
WITH RECURSIVE used AS (
  SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'success' AND user_id IS NOT NULL AND ip IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (ip)
), reach AS (
  SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), rings AS (
  SELECT a AS user_id, min(b) AS ring_id, count(*) AS accounts FROM reach GROUP BY a HAVING count(*) > 1
)
SELECT user_id, ring_id, accounts, addresses
FROM rings JOIN (SELECT ring_id, count(DISTINCT ip) AS addresses FROM rings JOIN used USING (user_id) GROUP BY ring_id) USING (ring_id)
