-- Changed schedule keys per channel and broadcast day, per channel, per day and in total.
WITH s AS (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL),
t AS (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL),
sb AS (SELECT nscheduleid FROM s GROUP BY nscheduleid HAVING count(*) > 1),
tb AS (SELECT nscheduleid FROM t GROUP BY nscheduleid HAVING count(*) > 1),
bad AS (SELECT nscheduleid FROM sb UNION SELECT nscheduleid FROM tb),
s1 AS (SELECT * FROM s WHERE nscheduleid NOT IN (SELECT nscheduleid FROM bad)),
t1 AS (SELECT * FROM t WHERE nscheduleid NOT IN (SELECT nscheduleid FROM bad)),
j AS (SELECT coalesce(s1.nscheduleid, t1.nscheduleid) AS nscheduleid,
        s1.nchannelid AS sch, t1.nchannelid AS tch, s1.dtstart AS sst, t1.dtstart AS tst,
        CASE WHEN t1.nscheduleid IS NULL THEN 'insert' WHEN s1.nscheduleid IS NULL THEN 'delete'
             WHEN s1.nchannelid IS DISTINCT FROM t1.nchannelid OR s1.nprogrammeid IS DISTINCT FROM t1.nprogrammeid
               OR s1.strdescription IS DISTINCT FROM t1.strdescription OR s1.dtstart IS DISTINCT FROM t1.dtstart
               OR s1.dtend IS DISTINCT FROM t1.dtend OR s1.dtmodified IS DISTINCT FROM t1.dtmodified
             THEN 'update' ELSE 'identical' END AS op
      FROM s1 FULL OUTER JOIN t1 ON s1.nscheduleid = t1.nscheduleid),
c AS (SELECT op, CASE WHEN op = 'delete' THEN tch ELSE sch END AS nchannelid,
        CAST(CASE WHEN op = 'delete' THEN tst ELSE sst END AS DATE) AS day
      FROM j WHERE op <> 'identical')
SELECT concat_ws(',', CASE WHEN grouping(nchannelid) = 0 THEN 'nchannelid' END, CASE WHEN grouping(day) = 0 THEN 'day' END) AS grouped_by,
  nchannelid, day,
  count(*) FILTER (WHERE op = 'insert') AS inserted, count(*) FILTER (WHERE op = 'delete') AS deleted,
  count(*) FILTER (WHERE op = 'update') AS updated
FROM c GROUP BY CUBE (nchannelid, day)
