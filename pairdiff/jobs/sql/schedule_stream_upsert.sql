-- Live schedule table with export rows merged in, nothing deleted.
WITH s AS (SELECT DISTINCT * FROM schedule_new), t AS (SELECT DISTINCT * FROM schedule_live),
bad AS (SELECT nscheduleid FROM s WHERE nscheduleid IS NOT NULL GROUP BY nscheduleid HAVING count(*) > 1
        UNION SELECT nscheduleid FROM t WHERE nscheduleid IS NOT NULL GROUP BY nscheduleid HAVING count(*) > 1)
SELECT DISTINCT * FROM (
  SELECT * FROM s WHERE nscheduleid IS NULL OR nscheduleid NOT IN (SELECT nscheduleid FROM bad)
  UNION ALL SELECT * FROM t WHERE nscheduleid IN (SELECT nscheduleid FROM bad)
  UNION ALL SELECT * FROM t WHERE nscheduleid IS NULL
  UNION ALL SELECT * FROM t WHERE nscheduleid NOT IN (SELECT nscheduleid FROM bad)
    AND nscheduleid NOT IN (SELECT nscheduleid FROM s WHERE nscheduleid IS NOT NULL))
