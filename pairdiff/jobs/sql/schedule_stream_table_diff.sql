-- Classify every schedule key between export and live (conflicting keys left out).
WITH s AS (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL),
t AS (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL),
bad AS (SELECT nscheduleid FROM s GROUP BY nscheduleid HAVING count(*) > 1
        UNION SELECT nscheduleid FROM t GROUP BY nscheduleid HAVING count(*) > 1),
s1 AS (SELECT * FROM s WHERE nscheduleid NOT IN (SELECT nscheduleid FROM bad)),
t1 AS (SELECT * FROM t WHERE nscheduleid NOT IN (SELECT nscheduleid FROM bad)),
j AS (SELECT coalesce(s1.nscheduleid, t1.nscheduleid) AS nscheduleid, s1.nscheduleid AS sk, t1.nscheduleid AS tk,
        list_filter([
          CASE WHEN s1.nchannelid IS DISTINCT FROM t1.nchannelid THEN 'nchannelid' END,
          CASE WHEN s1.nprogrammeid IS DISTINCT FROM t1.nprogrammeid THEN 'nprogrammeid' END,
          CASE WHEN s1.strdescription IS DISTINCT FROM t1.strdescription THEN 'strdescription' END,
          CASE WHEN s1.dtstart IS DISTINCT FROM t1.dtstart THEN 'dtstart' END,
          CASE WHEN s1.dtend IS DISTINCT FROM t1.dtend THEN 'dtend' END,
          CASE WHEN s1.dtmodified IS DISTINCT FROM t1.dtmodified THEN 'dtmodified' END
        ], lambda x: x IS NOT NULL) AS d
      FROM s1 FULL OUTER JOIN t1 ON s1.nscheduleid = t1.nscheduleid)
SELECT nscheduleid,
  CASE WHEN tk IS NULL THEN 'insert' WHEN sk IS NULL THEN 'delete' WHEN len(d) > 0 THEN 'update' ELSE 'identical' END AS op,
  CASE WHEN sk IS NOT NULL AND tk IS NOT NULL THEN d ELSE []::VARCHAR[] END AS changed
FROM j
