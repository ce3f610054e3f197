-- Credits added, removed and changed per person.
WITH s AS (SELECT DISTINCT * FROM schedule_person_new
           WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
t AS (SELECT DISTINCT * FROM schedule_person_live
      WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
bad AS (SELECT nscheduleid, npersonid, ntype FROM s GROUP BY ALL HAVING count(*) > 1
        UNION SELECT nscheduleid, npersonid, ntype FROM t GROUP BY ALL HAVING count(*) > 1),
s1 AS (SELECT * FROM s ANTI JOIN bad USING (nscheduleid, npersonid, ntype)),
t1 AS (SELECT * FROM t ANTI JOIN bad USING (nscheduleid, npersonid, ntype)),
j AS (SELECT coalesce(s1.npersonid, t1.npersonid) AS npersonid,
        CASE WHEN t1.nscheduleid IS NULL THEN 'insert' WHEN s1.nscheduleid IS NULL THEN 'delete'
             WHEN s1.norder IS DISTINCT FROM t1.norder OR s1.strrole IS DISTINCT FROM t1.strrole THEN 'update'
             ELSE 'identical' END AS op
      FROM s1 FULL OUTER JOIN t1 ON s1.nscheduleid = t1.nscheduleid AND s1.npersonid = t1.npersonid
        AND s1.ntype = t1.ntype)
SELECT npersonid, count(*) FILTER (WHERE op = 'insert') AS added, count(*) FILTER (WHERE op = 'delete') AS removed,
  count(*) FILTER (WHERE op = 'update') AS changed
FROM j WHERE op <> 'identical' GROUP BY npersonid
