-- Exact repeats and conflicting keys per table.
SELECT 'person_new' AS table_name, (SELECT count(*) FROM person_new) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM person_new)) AS distinct_rows,
  (SELECT count(*) FROM person_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_new)) AS repeated,
  (SELECT count(*) FROM (SELECT nid FROM (SELECT DISTINCT * FROM person_new) GROUP BY nid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'person_live' AS table_name, (SELECT count(*) FROM person_live) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM person_live)) AS distinct_rows,
  (SELECT count(*) FROM person_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_live)) AS repeated,
  (SELECT count(*) FROM (SELECT nid FROM (SELECT DISTINCT * FROM person_live) GROUP BY nid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'channel_new' AS table_name, (SELECT count(*) FROM channel_new) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_new)) AS distinct_rows,
  (SELECT count(*) FROM channel_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_new)) AS repeated,
  (SELECT count(*) FROM (SELECT nid FROM (SELECT DISTINCT * FROM channel_new) GROUP BY nid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'channel_live' AS table_name, (SELECT count(*) FROM channel_live) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_live)) AS distinct_rows,
  (SELECT count(*) FROM channel_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_live)) AS repeated,
  (SELECT count(*) FROM (SELECT nid FROM (SELECT DISTINCT * FROM channel_live) GROUP BY nid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'schedule_new' AS table_name, (SELECT count(*) FROM schedule_new) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_new)) AS distinct_rows,
  (SELECT count(*) FROM schedule_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_new)) AS repeated,
  (SELECT count(*) FROM (SELECT nscheduleid FROM (SELECT DISTINCT * FROM schedule_new) GROUP BY nscheduleid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'schedule_live' AS table_name, (SELECT count(*) FROM schedule_live) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_live)) AS distinct_rows,
  (SELECT count(*) FROM schedule_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_live)) AS repeated,
  (SELECT count(*) FROM (SELECT nscheduleid FROM (SELECT DISTINCT * FROM schedule_live) GROUP BY nscheduleid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'schedule_person_new' AS table_name, (SELECT count(*) FROM schedule_person_new) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_new)) AS distinct_rows,
  (SELECT count(*) FROM schedule_person_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_new)) AS repeated,
  (SELECT count(*) FROM (SELECT nscheduleid, npersonid, ntype FROM (SELECT DISTINCT * FROM schedule_person_new) GROUP BY nscheduleid, npersonid, ntype HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'schedule_person_live' AS table_name, (SELECT count(*) FROM schedule_person_live) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_live)) AS distinct_rows,
  (SELECT count(*) FROM schedule_person_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_live)) AS repeated,
  (SELECT count(*) FROM (SELECT nscheduleid, npersonid, ntype FROM (SELECT DISTINCT * FROM schedule_person_live) GROUP BY nscheduleid, npersonid, ntype HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'programme_keyword_new' AS table_name, (SELECT count(*) FROM programme_keyword_new) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_new)) AS distinct_rows,
  (SELECT count(*) FROM programme_keyword_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_new)) AS repeated,
  (SELECT count(*) FROM (SELECT nprogrammeid, nkeywordid FROM (SELECT DISTINCT * FROM programme_keyword_new) GROUP BY nprogrammeid, nkeywordid HAVING count(*) > 1)) AS conflicting_keys
UNION ALL SELECT 'programme_keyword_live' AS table_name, (SELECT count(*) FROM programme_keyword_live) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_live)) AS distinct_rows,
  (SELECT count(*) FROM programme_keyword_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_live)) AS repeated,
  (SELECT count(*) FROM (SELECT nprogrammeid, nkeywordid FROM (SELECT DISTINCT * FROM programme_keyword_live) GROUP BY nprogrammeid, nkeywordid HAVING count(*) > 1)) AS conflicting_keys
