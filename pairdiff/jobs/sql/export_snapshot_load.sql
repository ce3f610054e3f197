-- Rows read, repeats dropped, rows quarantined and rows written per table.
SELECT 'person_new' AS table_name, (SELECT count(*) FROM person_new) AS rows_read,
  (SELECT count(*) FROM person_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_new)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM person_new) d WHERE NOT (nid IS NOT NULL) OR (nid) IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM person_new) d WHERE (nid IS NOT NULL) AND (nid) NOT IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'person_live' AS table_name, (SELECT count(*) FROM person_live) AS rows_read,
  (SELECT count(*) FROM person_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_live)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM person_live) d WHERE NOT (nid IS NOT NULL) OR (nid) IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM person_live) d WHERE (nid IS NOT NULL) AND (nid) NOT IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'channel_new' AS table_name, (SELECT count(*) FROM channel_new) AS rows_read,
  (SELECT count(*) FROM channel_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_new)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_new) d WHERE NOT (nid IS NOT NULL) OR (nid) IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM channel_new WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_new) d WHERE (nid IS NOT NULL) AND (nid) NOT IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM channel_new WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'channel_live' AS table_name, (SELECT count(*) FROM channel_live) AS rows_read,
  (SELECT count(*) FROM channel_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_live)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_live) d WHERE NOT (nid IS NOT NULL) OR (nid) IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM channel_live WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_live) d WHERE (nid IS NOT NULL) AND (nid) NOT IN
     (SELECT (nid) FROM (SELECT DISTINCT * FROM channel_live WHERE nid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'schedule_new' AS table_name, (SELECT count(*) FROM schedule_new) AS rows_read,
  (SELECT count(*) FROM schedule_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_new)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_new) d WHERE NOT (nscheduleid IS NOT NULL) OR (nscheduleid) IN
     (SELECT (nscheduleid) FROM (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_new) d WHERE (nscheduleid IS NOT NULL) AND (nscheduleid) NOT IN
     (SELECT (nscheduleid) FROM (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'schedule_live' AS table_name, (SELECT count(*) FROM schedule_live) AS rows_read,
  (SELECT count(*) FROM schedule_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_live)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_live) d WHERE NOT (nscheduleid IS NOT NULL) OR (nscheduleid) IN
     (SELECT (nscheduleid) FROM (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_live) d WHERE (nscheduleid IS NOT NULL) AND (nscheduleid) NOT IN
     (SELECT (nscheduleid) FROM (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'schedule_person_new' AS table_name, (SELECT count(*) FROM schedule_person_new) AS rows_read,
  (SELECT count(*) FROM schedule_person_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_new)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_new) d WHERE NOT (nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) OR (nscheduleid, npersonid, ntype) IN
     (SELECT (nscheduleid, npersonid, ntype) FROM (SELECT DISTINCT * FROM schedule_person_new WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_new) d WHERE (nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) AND (nscheduleid, npersonid, ntype) NOT IN
     (SELECT (nscheduleid, npersonid, ntype) FROM (SELECT DISTINCT * FROM schedule_person_new WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'schedule_person_live' AS table_name, (SELECT count(*) FROM schedule_person_live) AS rows_read,
  (SELECT count(*) FROM schedule_person_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_live)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_live) d WHERE NOT (nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) OR (nscheduleid, npersonid, ntype) IN
     (SELECT (nscheduleid, npersonid, ntype) FROM (SELECT DISTINCT * FROM schedule_person_live WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_person_live) d WHERE (nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) AND (nscheduleid, npersonid, ntype) NOT IN
     (SELECT (nscheduleid, npersonid, ntype) FROM (SELECT DISTINCT * FROM schedule_person_live WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'programme_keyword_new' AS table_name, (SELECT count(*) FROM programme_keyword_new) AS rows_read,
  (SELECT count(*) FROM programme_keyword_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_new)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_new) d WHERE NOT (nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) OR (nprogrammeid, nkeywordid) IN
     (SELECT (nprogrammeid, nkeywordid) FROM (SELECT DISTINCT * FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_new) d WHERE (nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) AND (nprogrammeid, nkeywordid) NOT IN
     (SELECT (nprogrammeid, nkeywordid) FROM (SELECT DISTINCT * FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
UNION ALL SELECT 'programme_keyword_live' AS table_name, (SELECT count(*) FROM programme_keyword_live) AS rows_read,
  (SELECT count(*) FROM programme_keyword_live) - (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_live)) AS repeats_dropped,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_live) d WHERE NOT (nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) OR (nprogrammeid, nkeywordid) IN
     (SELECT (nprogrammeid, nkeywordid) FROM (SELECT DISTINCT * FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_quarantined,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM programme_keyword_live) d WHERE (nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) AND (nprogrammeid, nkeywordid) NOT IN
     (SELECT (nprogrammeid, nkeywordid) FROM (SELECT DISTINCT * FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS rows_written
