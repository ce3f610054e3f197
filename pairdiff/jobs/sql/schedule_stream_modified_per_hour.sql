-- Distinct export schedule rows per hour of modification.
SELECT date_trunc('hour', dtmodified) AS hour_start, count(*) AS rows
FROM (SELECT DISTINCT * FROM schedule_new) GROUP BY 1
