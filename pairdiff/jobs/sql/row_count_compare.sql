-- Rows and distinct keys of each table's two copies.
SELECT 'person' AS table_name, (SELECT count(*) FROM person_new) AS src_rows, (SELECT count(*) FROM person_live) AS tgt_rows,
  (SELECT count(*) FROM (SELECT DISTINCT nid FROM person_new WHERE nid IS NOT NULL)) AS src_keys,
  (SELECT count(*) FROM (SELECT DISTINCT nid FROM person_live WHERE nid IS NOT NULL)) AS tgt_keys,
  (SELECT count(*) FROM person_new) - (SELECT count(*) FROM person_live) AS row_diff
UNION ALL SELECT 'channel' AS table_name, (SELECT count(*) FROM channel_new) AS src_rows, (SELECT count(*) FROM channel_live) AS tgt_rows,
  (SELECT count(*) FROM (SELECT DISTINCT nid FROM channel_new WHERE nid IS NOT NULL)) AS src_keys,
  (SELECT count(*) FROM (SELECT DISTINCT nid FROM channel_live WHERE nid IS NOT NULL)) AS tgt_keys,
  (SELECT count(*) FROM channel_new) - (SELECT count(*) FROM channel_live) AS row_diff
UNION ALL SELECT 'schedule' AS table_name, (SELECT count(*) FROM schedule_new) AS src_rows, (SELECT count(*) FROM schedule_live) AS tgt_rows,
  (SELECT count(*) FROM (SELECT DISTINCT nscheduleid FROM schedule_new WHERE nscheduleid IS NOT NULL)) AS src_keys,
  (SELECT count(*) FROM (SELECT DISTINCT nscheduleid FROM schedule_live WHERE nscheduleid IS NOT NULL)) AS tgt_keys,
  (SELECT count(*) FROM schedule_new) - (SELECT count(*) FROM schedule_live) AS row_diff
UNION ALL SELECT 'schedule_person' AS table_name, (SELECT count(*) FROM schedule_person_new) AS src_rows, (SELECT count(*) FROM schedule_person_live) AS tgt_rows,
  (SELECT count(*) FROM (SELECT DISTINCT nscheduleid, npersonid, ntype FROM schedule_person_new WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL)) AS src_keys,
  (SELECT count(*) FROM (SELECT DISTINCT nscheduleid, npersonid, ntype FROM schedule_person_live WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL)) AS tgt_keys,
  (SELECT count(*) FROM schedule_person_new) - (SELECT count(*) FROM schedule_person_live) AS row_diff
UNION ALL SELECT 'programme_keyword' AS table_name, (SELECT count(*) FROM programme_keyword_new) AS src_rows, (SELECT count(*) FROM programme_keyword_live) AS tgt_rows,
  (SELECT count(*) FROM (SELECT DISTINCT nprogrammeid, nkeywordid FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL)) AS src_keys,
  (SELECT count(*) FROM (SELECT DISTINCT nprogrammeid, nkeywordid FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL)) AS tgt_keys,
  (SELECT count(*) FROM programme_keyword_new) - (SELECT count(*) FROM programme_keyword_live) AS row_diff
