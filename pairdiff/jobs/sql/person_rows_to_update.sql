-- Person nids on both sides whose rows differ, both images side by side.
WITH s AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
t AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s GROUP BY nid HAVING count(*) > 1
        UNION SELECT nid FROM t GROUP BY nid HAVING count(*) > 1),
s1 AS (SELECT * FROM s WHERE nid NOT IN (SELECT nid FROM bad)),
t1 AS (SELECT * FROM t WHERE nid NOT IN (SELECT nid FROM bad))
SELECT s1.nid, s1.strname AS src_strname, s1.dtbirth AS src_dtbirth, s1.dtdeath AS src_dtdeath,
  s1.bmale AS src_bmale, s1.strdescription AS src_strdescription,
  t1.strname AS tgt_strname, t1.dtbirth AS tgt_dtbirth, t1.dtdeath AS tgt_dtdeath,
  t1.bmale AS tgt_bmale, t1.strdescription AS tgt_strdescription
FROM s1 JOIN t1 ON s1.nid = t1.nid
WHERE s1.strname IS DISTINCT FROM t1.strname OR s1.dtbirth IS DISTINCT FROM t1.dtbirth
   OR s1.dtdeath IS DISTINCT FROM t1.dtdeath OR s1.bmale IS DISTINCT FROM t1.bmale
   OR s1.strdescription IS DISTINCT FROM t1.strdescription
