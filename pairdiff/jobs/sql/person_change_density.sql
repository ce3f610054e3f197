-- Inserted, deleted, updated and identical person keys per range of a million ids.
WITH s AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
t AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s GROUP BY nid HAVING count(*) > 1
        UNION SELECT nid FROM t GROUP BY nid HAVING count(*) > 1),
s1 AS (SELECT * FROM s WHERE nid NOT IN (SELECT nid FROM bad)),
t1 AS (SELECT * FROM t WHERE nid NOT IN (SELECT nid FROM bad)),
j AS (SELECT coalesce(s1.nid, t1.nid) AS nid,
        CASE WHEN t1.nid IS NULL THEN 'insert' WHEN s1.nid IS NULL THEN 'delete'
             WHEN s1.strname IS DISTINCT FROM t1.strname OR s1.dtbirth IS DISTINCT FROM t1.dtbirth
               OR s1.dtdeath IS DISTINCT FROM t1.dtdeath OR s1.bmale IS DISTINCT FROM t1.bmale
               OR s1.strdescription IS DISTINCT FROM t1.strdescription THEN 'update' ELSE 'identical' END AS op
      FROM s1 FULL OUTER JOIN t1 ON s1.nid = t1.nid)
SELECT left((CASE WHEN nid < 0 THEN '-' ELSE '+' END) ||
    (CASE WHEN length(CAST(abs(nid) AS VARCHAR)) >= 12 THEN CAST(abs(nid) AS VARCHAR) ELSE lpad(CAST(abs(nid) AS VARCHAR), 12, '0') END), 7) AS bucket,
  count(*) FILTER (WHERE op = 'insert') AS inserted, count(*) FILTER (WHERE op = 'delete') AS deleted,
  count(*) FILTER (WHERE op = 'update') AS updated, count(*) FILTER (WHERE op = 'identical') AS identical
FROM j GROUP BY 1
