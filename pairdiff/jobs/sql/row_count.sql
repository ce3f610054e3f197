-- Rows per table.
SELECT 'person_new' AS table_name, count(*) AS row_count FROM person_new
UNION ALL SELECT 'person_live' AS table_name, count(*) AS row_count FROM person_live
UNION ALL SELECT 'channel_new' AS table_name, count(*) AS row_count FROM channel_new
UNION ALL SELECT 'channel_live' AS table_name, count(*) AS row_count FROM channel_live
UNION ALL SELECT 'schedule_new' AS table_name, count(*) AS row_count FROM schedule_new
UNION ALL SELECT 'schedule_live' AS table_name, count(*) AS row_count FROM schedule_live
UNION ALL SELECT 'schedule_person_new' AS table_name, count(*) AS row_count FROM schedule_person_new
UNION ALL SELECT 'schedule_person_live' AS table_name, count(*) AS row_count FROM schedule_person_live
UNION ALL SELECT 'programme_keyword_new' AS table_name, count(*) AS row_count FROM programme_keyword_new
UNION ALL SELECT 'programme_keyword_live' AS table_name, count(*) AS row_count FROM programme_keyword_live
