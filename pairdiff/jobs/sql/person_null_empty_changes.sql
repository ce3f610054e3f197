-- Changed person cells where one side is null and the other the empty string.
WITH s AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
t AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s GROUP BY nid HAVING count(*) > 1
        UNION SELECT nid FROM t GROUP BY nid HAVING count(*) > 1),
j AS (SELECT s.nid, s.strname AS sn, t.strname AS tn, s.strdescription AS sx, t.strdescription AS tx
      FROM s JOIN t ON s.nid = t.nid WHERE s.nid NOT IN (SELECT nid FROM bad))
SELECT nid, 'strname', tn IS NULL FROM j WHERE (tn IS NULL AND sn = '') OR (sn IS NULL AND tn = '')
UNION ALL SELECT nid, 'strdescription', tx IS NULL FROM j WHERE (tx IS NULL AND sx = '') OR (sx IS NULL AND tx = '')
