-- One row per differing cell of person nids on both sides.
WITH s AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
t AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s GROUP BY nid HAVING count(*) > 1
        UNION SELECT nid FROM t GROUP BY nid HAVING count(*) > 1),
s1 AS (SELECT * FROM s WHERE nid NOT IN (SELECT nid FROM bad)),
t1 AS (SELECT * FROM t WHERE nid NOT IN (SELECT nid FROM bad)),
j AS (SELECT s1.nid, s1.strname AS sn, t1.strname AS tn, s1.dtbirth AS sb, t1.dtbirth AS tb,
        s1.dtdeath AS sd, t1.dtdeath AS td, s1.bmale AS sm, t1.bmale AS tm,
        s1.strdescription AS sx, t1.strdescription AS tx
      FROM s1 JOIN t1 ON s1.nid = t1.nid)
SELECT nid, 'strname', tn, sn FROM j WHERE sn IS DISTINCT FROM tn
UNION ALL SELECT nid, 'dtbirth', CAST(tb AS VARCHAR), CAST(sb AS VARCHAR) FROM j WHERE sb IS DISTINCT FROM tb
UNION ALL SELECT nid, 'dtdeath', CAST(td AS VARCHAR), CAST(sd AS VARCHAR) FROM j WHERE sd IS DISTINCT FROM td
UNION ALL SELECT nid, 'bmale', CASE WHEN tm THEN '1' WHEN NOT tm THEN '0' END,
  CASE WHEN sm THEN '1' WHEN NOT sm THEN '0' END FROM j WHERE sm IS DISTINCT FROM tm
UNION ALL SELECT nid, 'strdescription', tx, sx FROM j WHERE sx IS DISTINCT FROM tx
