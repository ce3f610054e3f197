-- All-key table: insert, delete or identical per distinct pair.
WITH s AS (SELECT DISTINCT * FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
t AS (SELECT DISTINCT * FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL)
SELECT coalesce(s.nprogrammeid, t.nprogrammeid) AS nprogrammeid, coalesce(s.nkeywordid, t.nkeywordid) AS nkeywordid,
  CASE WHEN t.nprogrammeid IS NULL THEN 'insert' WHEN s.nprogrammeid IS NULL THEN 'delete' ELSE 'identical' END AS op
FROM s FULL OUTER JOIN t ON s.nprogrammeid = t.nprogrammeid AND s.nkeywordid = t.nkeywordid
