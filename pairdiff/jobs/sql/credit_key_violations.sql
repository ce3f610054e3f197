-- Live credit keys that repeat or have a null part.
SELECT nscheduleid, npersonid, ntype, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT nscheduleid, npersonid, ntype, norder, strrole, count(*) AS n FROM schedule_person_live GROUP BY ALL)
GROUP BY nscheduleid, npersonid, ntype
HAVING sum(n) > 1 OR nscheduleid IS NULL OR npersonid IS NULL OR ntype IS NULL
