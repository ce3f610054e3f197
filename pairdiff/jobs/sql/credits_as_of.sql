WITH versions AS (
  SELECT TIMESTAMP '2026-12-20 01:59:59' AS moment, * FROM (SELECT DISTINCT * FROM schedule_live)
  UNION ALL
  SELECT TIMESTAMP '2026-12-20 02:00:00' AS moment, * FROM (SELECT DISTINCT * FROM schedule_new))
SELECT moment, nscheduleid, npersonid, ntype, nchannelid, nprogrammeid, dtstart, dtend
FROM versions JOIN (SELECT DISTINCT * FROM schedule_person_new) USING (nscheduleid)
