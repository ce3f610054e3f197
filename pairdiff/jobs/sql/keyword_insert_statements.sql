-- One INSERT ... SET per distinct export keyword pair absent from the live copy.
SELECT nprogrammeid, nkeywordid,
  'INSERT INTO `programme_keyword` SET `nprogrammeid`=' || CAST(nprogrammeid AS VARCHAR) || ',`nkeywordid`=' || CAST(nkeywordid AS VARCHAR) || ';' AS statement
FROM (SELECT DISTINCT * FROM programme_keyword_new s
      WHERE NOT EXISTS (SELECT 1 FROM programme_keyword_live t WHERE t.nprogrammeid = s.nprogrammeid AND t.nkeywordid = s.nkeywordid))
