-- The insert, delete and update rows of the person diff.
WITH s AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
t AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s GROUP BY nid HAVING count(*) > 1
        UNION SELECT nid FROM t GROUP BY nid HAVING count(*) > 1),
s1 AS (SELECT * FROM s WHERE nid NOT IN (SELECT nid FROM bad)),
t1 AS (SELECT * FROM t WHERE nid NOT IN (SELECT nid FROM bad)),
j AS (SELECT coalesce(s1.nid, t1.nid) AS nid, s1.nid AS snid, t1.nid AS tnid,
        list_filter([
          CASE WHEN s1.strname IS DISTINCT FROM t1.strname THEN 'strname' END,
          CASE WHEN s1.dtbirth IS DISTINCT FROM t1.dtbirth THEN 'dtbirth' END,
          CASE WHEN s1.dtdeath IS DISTINCT FROM t1.dtdeath THEN 'dtdeath' END,
          CASE WHEN s1.bmale IS DISTINCT FROM t1.bmale THEN 'bmale' END,
          CASE WHEN s1.strdescription IS DISTINCT FROM t1.strdescription THEN 'strdescription' END
        ], lambda x: x IS NOT NULL) AS d
      FROM s1 FULL OUTER JOIN t1 ON s1.nid = t1.nid)
SELECT nid,
  CASE WHEN tnid IS NULL THEN 'insert' WHEN snid IS NULL THEN 'delete' ELSE 'update' END AS op,
  CASE WHEN snid IS NOT NULL AND tnid IS NOT NULL THEN d ELSE []::VARCHAR[] END AS changed
FROM j WHERE tnid IS NULL OR snid IS NULL OR len(d) > 0
