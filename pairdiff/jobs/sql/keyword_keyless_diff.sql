-- Whole rows whose copy counts differ between export and live.
WITH s AS (SELECT nprogrammeid, nkeywordid, count(*) AS c FROM programme_keyword_new GROUP BY ALL),
t AS (SELECT nprogrammeid, nkeywordid, count(*) AS c FROM programme_keyword_live GROUP BY ALL)
SELECT coalesce(s.nprogrammeid, t.nprogrammeid), coalesce(s.nkeywordid, t.nkeywordid),
  coalesce(s.c, 0) AS src_copies, coalesce(t.c, 0) AS tgt_copies
FROM s FULL OUTER JOIN t ON s.nprogrammeid IS NOT DISTINCT FROM t.nprogrammeid
  AND s.nkeywordid IS NOT DISTINCT FROM t.nkeywordid
WHERE coalesce(s.c, 0) <> coalesce(t.c, 0)
