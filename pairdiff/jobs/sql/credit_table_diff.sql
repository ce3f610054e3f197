-- Classify credits by (nscheduleid, npersonid, ntype); null key parts and conflicts left out.
WITH s AS (SELECT DISTINCT * FROM schedule_person_new
           WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
t AS (SELECT DISTINCT * FROM schedule_person_live
      WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
bad AS (SELECT nscheduleid, npersonid, ntype FROM s GROUP BY ALL HAVING count(*) > 1
        UNION SELECT nscheduleid, npersonid, ntype FROM t GROUP BY ALL HAVING count(*) > 1),
s1 AS (SELECT * FROM s ANTI JOIN bad USING (nscheduleid, npersonid, ntype)),
t1 AS (SELECT * FROM t ANTI JOIN bad USING (nscheduleid, npersonid, ntype)),
j AS (SELECT coalesce(s1.nscheduleid, t1.nscheduleid) AS nscheduleid,
        coalesce(s1.npersonid, t1.npersonid) AS npersonid, coalesce(s1.ntype, t1.ntype) AS ntype,
        s1.nscheduleid IS NOT NULL AS sin, t1.nscheduleid IS NOT NULL AS tin,
        list_filter([CASE WHEN s1.norder IS DISTINCT FROM t1.norder THEN 'norder' END,
                     CASE WHEN s1.strrole IS DISTINCT FROM t1.strrole THEN 'strrole' END],
                    lambda x: x IS NOT NULL) AS d
      FROM s1 FULL OUTER JOIN t1 ON s1.nscheduleid = t1.nscheduleid AND s1.npersonid = t1.npersonid
        AND s1.ntype = t1.ntype)
SELECT nscheduleid, npersonid, ntype,
  CASE WHEN NOT tin THEN 'insert' WHEN NOT sin THEN 'delete' WHEN len(d) > 0 THEN 'update' ELSE 'identical' END AS op,
  CASE WHEN sin AND tin THEN d ELSE []::VARCHAR[] END AS changed
FROM j
