-- Per table and column, the number of updated keys whose value changed.
WITH person_s AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
person_t AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
person_bad AS (SELECT nid FROM person_s GROUP BY ALL HAVING count(*) > 1 UNION SELECT nid FROM person_t GROUP BY ALL HAVING count(*) > 1),
person_j AS (SELECT coalesce(s.nid, t.nid) AS nid, CASE WHEN t.nid IS NULL THEN 'insert' WHEN s.nid IS NULL THEN 'delete'
    WHEN s.strname IS DISTINCT FROM t.strname OR s.dtbirth IS DISTINCT FROM t.dtbirth OR s.dtdeath IS DISTINCT FROM t.dtdeath OR s.bmale IS DISTINCT FROM t.bmale OR s.strdescription IS DISTINCT FROM t.strdescription THEN 'update' ELSE 'identical' END AS op
  FROM (SELECT * FROM person_s ANTI JOIN person_bad USING (nid)) s FULL OUTER JOIN (SELECT * FROM person_t ANTI JOIN person_bad USING (nid)) t ON s.nid = t.nid),
channel_s AS (SELECT DISTINCT * FROM channel_new WHERE nid IS NOT NULL),
channel_t AS (SELECT DISTINCT * FROM channel_live WHERE nid IS NOT NULL),
channel_bad AS (SELECT nid FROM channel_s GROUP BY ALL HAVING count(*) > 1 UNION SELECT nid FROM channel_t GROUP BY ALL HAVING count(*) > 1),
channel_j AS (SELECT coalesce(s.nid, t.nid) AS nid, CASE WHEN t.nid IS NULL THEN 'insert' WHEN s.nid IS NULL THEN 'delete'
    WHEN s.ncategoryid IS DISTINCT FROM t.ncategoryid OR s.strdescription IS DISTINCT FROM t.strdescription OR s.stremail IS DISTINCT FROM t.stremail OR s.strimagepath IS DISTINCT FROM t.strimagepath OR s.strname IS DISTINCT FROM t.strname OR s.strpostaladdress IS DISTINCT FROM t.strpostaladdress OR s.strtelephone IS DISTINCT FROM t.strtelephone OR s.strwebsiteurl IS DISTINCT FROM t.strwebsiteurl OR s.norderingno IS DISTINCT FROM t.norderingno OR s.bincludeinlibrarysearch IS DISTINCT FROM t.bincludeinlibrarysearch OR s.strshortname IS DISTINCT FROM t.strshortname OR s.ncountryid IS DISTINCT FROM t.ncountryid OR s.strcountryname IS DISTINCT FROM t.strcountryname OR s.strshortcountryname IS DISTINCT FROM t.strshortcountryname OR s.strwatchliveurl IS DISTINCT FROM t.strwatchliveurl THEN 'update' ELSE 'identical' END AS op
  FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s FULL OUTER JOIN (SELECT * FROM channel_t ANTI JOIN channel_bad USING (nid)) t ON s.nid = t.nid),
schedule_s AS (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL),
schedule_t AS (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL),
schedule_bad AS (SELECT nscheduleid FROM schedule_s GROUP BY ALL HAVING count(*) > 1 UNION SELECT nscheduleid FROM schedule_t GROUP BY ALL HAVING count(*) > 1),
schedule_j AS (SELECT coalesce(s.nscheduleid, t.nscheduleid) AS nscheduleid, CASE WHEN t.nscheduleid IS NULL THEN 'insert' WHEN s.nscheduleid IS NULL THEN 'delete'
    WHEN s.nchannelid IS DISTINCT FROM t.nchannelid OR s.nprogrammeid IS DISTINCT FROM t.nprogrammeid OR s.strdescription IS DISTINCT FROM t.strdescription OR s.dtstart IS DISTINCT FROM t.dtstart OR s.dtend IS DISTINCT FROM t.dtend OR s.dtmodified IS DISTINCT FROM t.dtmodified THEN 'update' ELSE 'identical' END AS op
  FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s FULL OUTER JOIN (SELECT * FROM schedule_t ANTI JOIN schedule_bad USING (nscheduleid)) t ON s.nscheduleid = t.nscheduleid),
schedule_person_s AS (SELECT DISTINCT * FROM schedule_person_new WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
schedule_person_t AS (SELECT DISTINCT * FROM schedule_person_live WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
schedule_person_bad AS (SELECT nscheduleid, npersonid, ntype FROM schedule_person_s GROUP BY ALL HAVING count(*) > 1 UNION SELECT nscheduleid, npersonid, ntype FROM schedule_person_t GROUP BY ALL HAVING count(*) > 1),
schedule_person_j AS (SELECT coalesce(s.nscheduleid, t.nscheduleid) AS nscheduleid, coalesce(s.npersonid, t.npersonid) AS npersonid, coalesce(s.ntype, t.ntype) AS ntype, CASE WHEN t.nscheduleid IS NULL THEN 'insert' WHEN s.nscheduleid IS NULL THEN 'delete'
    WHEN s.norder IS DISTINCT FROM t.norder OR s.strrole IS DISTINCT FROM t.strrole THEN 'update' ELSE 'identical' END AS op
  FROM (SELECT * FROM schedule_person_s ANTI JOIN schedule_person_bad USING (nscheduleid, npersonid, ntype)) s FULL OUTER JOIN (SELECT * FROM schedule_person_t ANTI JOIN schedule_person_bad USING (nscheduleid, npersonid, ntype)) t ON s.nscheduleid = t.nscheduleid AND s.npersonid = t.npersonid AND s.ntype = t.ntype),
programme_keyword_s AS (SELECT DISTINCT * FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
programme_keyword_t AS (SELECT DISTINCT * FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
programme_keyword_bad AS (SELECT nprogrammeid, nkeywordid FROM programme_keyword_s GROUP BY ALL HAVING count(*) > 1 UNION SELECT nprogrammeid, nkeywordid FROM programme_keyword_t GROUP BY ALL HAVING count(*) > 1),
programme_keyword_j AS (SELECT coalesce(s.nprogrammeid, t.nprogrammeid) AS nprogrammeid, coalesce(s.nkeywordid, t.nkeywordid) AS nkeywordid, CASE WHEN t.nprogrammeid IS NULL THEN 'insert' WHEN s.nprogrammeid IS NULL THEN 'delete'
    WHEN FALSE THEN 'update' ELSE 'identical' END AS op
  FROM (SELECT * FROM programme_keyword_s ANTI JOIN programme_keyword_bad USING (nprogrammeid, nkeywordid)) s FULL OUTER JOIN (SELECT * FROM programme_keyword_t ANTI JOIN programme_keyword_bad USING (nprogrammeid, nkeywordid)) t ON s.nprogrammeid = t.nprogrammeid AND s.nkeywordid = t.nkeywordid)
SELECT * FROM (SELECT 'person' AS table_name, 'strname' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM person_s ANTI JOIN person_bad USING (nid)) s JOIN person_t t ON s.nid = t.nid WHERE s.strname IS DISTINCT FROM t.strname
UNION ALL SELECT 'person' AS table_name, 'dtbirth' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM person_s ANTI JOIN person_bad USING (nid)) s JOIN person_t t ON s.nid = t.nid WHERE s.dtbirth IS DISTINCT FROM t.dtbirth
UNION ALL SELECT 'person' AS table_name, 'dtdeath' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM person_s ANTI JOIN person_bad USING (nid)) s JOIN person_t t ON s.nid = t.nid WHERE s.dtdeath IS DISTINCT FROM t.dtdeath
UNION ALL SELECT 'person' AS table_name, 'bmale' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM person_s ANTI JOIN person_bad USING (nid)) s JOIN person_t t ON s.nid = t.nid WHERE s.bmale IS DISTINCT FROM t.bmale
UNION ALL SELECT 'person' AS table_name, 'strdescription' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM person_s ANTI JOIN person_bad USING (nid)) s JOIN person_t t ON s.nid = t.nid WHERE s.strdescription IS DISTINCT FROM t.strdescription
UNION ALL SELECT 'channel' AS table_name, 'ncategoryid' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.ncategoryid IS DISTINCT FROM t.ncategoryid
UNION ALL SELECT 'channel' AS table_name, 'strdescription' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strdescription IS DISTINCT FROM t.strdescription
UNION ALL SELECT 'channel' AS table_name, 'stremail' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.stremail IS DISTINCT FROM t.stremail
UNION ALL SELECT 'channel' AS table_name, 'strimagepath' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strimagepath IS DISTINCT FROM t.strimagepath
UNION ALL SELECT 'channel' AS table_name, 'strname' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strname IS DISTINCT FROM t.strname
UNION ALL SELECT 'channel' AS table_name, 'strpostaladdress' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strpostaladdress IS DISTINCT FROM t.strpostaladdress
UNION ALL SELECT 'channel' AS table_name, 'strtelephone' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strtelephone IS DISTINCT FROM t.strtelephone
UNION ALL SELECT 'channel' AS table_name, 'strwebsiteurl' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strwebsiteurl IS DISTINCT FROM t.strwebsiteurl
UNION ALL SELECT 'channel' AS table_name, 'norderingno' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.norderingno IS DISTINCT FROM t.norderingno
UNION ALL SELECT 'channel' AS table_name, 'bincludeinlibrarysearch' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.bincludeinlibrarysearch IS DISTINCT FROM t.bincludeinlibrarysearch
UNION ALL SELECT 'channel' AS table_name, 'strshortname' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strshortname IS DISTINCT FROM t.strshortname
UNION ALL SELECT 'channel' AS table_name, 'ncountryid' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.ncountryid IS DISTINCT FROM t.ncountryid
UNION ALL SELECT 'channel' AS table_name, 'strcountryname' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strcountryname IS DISTINCT FROM t.strcountryname
UNION ALL SELECT 'channel' AS table_name, 'strshortcountryname' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strshortcountryname IS DISTINCT FROM t.strshortcountryname
UNION ALL SELECT 'channel' AS table_name, 'strwatchliveurl' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM channel_s ANTI JOIN channel_bad USING (nid)) s JOIN channel_t t ON s.nid = t.nid WHERE s.strwatchliveurl IS DISTINCT FROM t.strwatchliveurl
UNION ALL SELECT 'schedule' AS table_name, 'nchannelid' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.nchannelid IS DISTINCT FROM t.nchannelid
UNION ALL SELECT 'schedule' AS table_name, 'nprogrammeid' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.nprogrammeid IS DISTINCT FROM t.nprogrammeid
UNION ALL SELECT 'schedule' AS table_name, 'strdescription' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.strdescription IS DISTINCT FROM t.strdescription
UNION ALL SELECT 'schedule' AS table_name, 'dtstart' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.dtstart IS DISTINCT FROM t.dtstart
UNION ALL SELECT 'schedule' AS table_name, 'dtend' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.dtend IS DISTINCT FROM t.dtend
UNION ALL SELECT 'schedule' AS table_name, 'dtmodified' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_s ANTI JOIN schedule_bad USING (nscheduleid)) s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.dtmodified IS DISTINCT FROM t.dtmodified
UNION ALL SELECT 'schedule_person' AS table_name, 'norder' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_person_s ANTI JOIN schedule_person_bad USING (nscheduleid, npersonid, ntype)) s JOIN schedule_person_t t ON s.nscheduleid = t.nscheduleid AND s.npersonid = t.npersonid AND s.ntype = t.ntype WHERE s.norder IS DISTINCT FROM t.norder
UNION ALL SELECT 'schedule_person' AS table_name, 'strrole' AS column_name, count(*) AS changed_cells FROM (SELECT * FROM schedule_person_s ANTI JOIN schedule_person_bad USING (nscheduleid, npersonid, ntype)) s JOIN schedule_person_t t ON s.nscheduleid = t.nscheduleid AND s.npersonid = t.npersonid AND s.ntype = t.ntype WHERE s.strrole IS DISTINCT FROM t.strrole) WHERE changed_cells > 0
