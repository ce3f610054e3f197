-- Referenced ids with no matching row in the export, per relation.
SELECT 'schedule.nchannelid' AS relation, nchannelid AS missing_id, count(*) AS referencing_rows
FROM (SELECT DISTINCT * FROM schedule_new) WHERE nchannelid IS NOT NULL AND nchannelid NOT IN (SELECT nid FROM channel_new WHERE nid IS NOT NULL)
GROUP BY nchannelid
UNION ALL
SELECT 'schedule_person.nscheduleid', nscheduleid, count(*)
FROM (SELECT DISTINCT * FROM schedule_person_new) WHERE nscheduleid IS NOT NULL
  AND nscheduleid NOT IN (SELECT nscheduleid FROM schedule_new WHERE nscheduleid IS NOT NULL)
GROUP BY nscheduleid
UNION ALL
SELECT 'schedule_person.npersonid', npersonid, count(*)
FROM (SELECT DISTINCT * FROM schedule_person_new) WHERE npersonid IS NOT NULL AND npersonid NOT IN (SELECT nid FROM person_new WHERE nid IS NOT NULL)
GROUP BY npersonid
