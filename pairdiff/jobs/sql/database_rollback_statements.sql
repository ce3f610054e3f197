-- Every table's rollback statements (live rows restored): DELETE and UPDATE text, and one VALUES tuple per re-inserted row.
WITH person_s0 AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
person_t0 AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
person_bad AS (SELECT nid FROM person_s0 GROUP BY ALL HAVING count(*) > 1 UNION SELECT nid FROM person_t0 GROUP BY ALL HAVING count(*) > 1),
person_s AS (SELECT * FROM person_s0 ANTI JOIN person_bad USING (nid)),
person_t AS (SELECT * FROM person_t0 ANTI JOIN person_bad USING (nid)),
channel_s0 AS (SELECT DISTINCT * FROM channel_live WHERE nid IS NOT NULL),
channel_t0 AS (SELECT DISTINCT * FROM channel_new WHERE nid IS NOT NULL),
channel_bad AS (SELECT nid FROM channel_s0 GROUP BY ALL HAVING count(*) > 1 UNION SELECT nid FROM channel_t0 GROUP BY ALL HAVING count(*) > 1),
channel_s AS (SELECT * FROM channel_s0 ANTI JOIN channel_bad USING (nid)),
channel_t AS (SELECT * FROM channel_t0 ANTI JOIN channel_bad USING (nid)),
schedule_s0 AS (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL),
schedule_t0 AS (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL),
schedule_bad AS (SELECT nscheduleid FROM schedule_s0 GROUP BY ALL HAVING count(*) > 1 UNION SELECT nscheduleid FROM schedule_t0 GROUP BY ALL HAVING count(*) > 1),
schedule_s AS (SELECT * FROM schedule_s0 ANTI JOIN schedule_bad USING (nscheduleid)),
schedule_t AS (SELECT * FROM schedule_t0 ANTI JOIN schedule_bad USING (nscheduleid)),
schedule_person_s0 AS (SELECT DISTINCT * FROM schedule_person_live WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
schedule_person_t0 AS (SELECT DISTINCT * FROM schedule_person_new WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
schedule_person_bad AS (SELECT nscheduleid, npersonid, ntype FROM schedule_person_s0 GROUP BY ALL HAVING count(*) > 1 UNION SELECT nscheduleid, npersonid, ntype FROM schedule_person_t0 GROUP BY ALL HAVING count(*) > 1),
schedule_person_s AS (SELECT * FROM schedule_person_s0 ANTI JOIN schedule_person_bad USING (nscheduleid, npersonid, ntype)),
schedule_person_t AS (SELECT * FROM schedule_person_t0 ANTI JOIN schedule_person_bad USING (nscheduleid, npersonid, ntype)),
programme_keyword_s0 AS (SELECT DISTINCT * FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
programme_keyword_t0 AS (SELECT DISTINCT * FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
programme_keyword_bad AS (SELECT nprogrammeid, nkeywordid FROM programme_keyword_s0 GROUP BY ALL HAVING count(*) > 1 UNION SELECT nprogrammeid, nkeywordid FROM programme_keyword_t0 GROUP BY ALL HAVING count(*) > 1),
programme_keyword_s AS (SELECT * FROM programme_keyword_s0 ANTI JOIN programme_keyword_bad USING (nprogrammeid, nkeywordid)),
programme_keyword_t AS (SELECT * FROM programme_keyword_t0 ANTI JOIN programme_keyword_bad USING (nprogrammeid, nkeywordid))
SELECT 'person' AS table_name, 'delete' AS section, 'DELETE FROM `person` WHERE `nid`=' || CASE WHEN t.nid IS NULL THEN 'NULL' ELSE CAST(t.nid AS VARCHAR) END || ';' AS text FROM person_t t ANTI JOIN person_s s USING (nid)
UNION ALL
SELECT 'person', 'update', 'UPDATE `person` SET ' || concat_ws(',',
    CASE WHEN s.strname IS DISTINCT FROM t.strname THEN '`strname`=' || CASE WHEN s.strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.dtbirth IS DISTINCT FROM t.dtbirth THEN '`dtbirth`=' || CASE WHEN s.dtbirth IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtbirth AS VARCHAR) || '''' END END,
    CASE WHEN s.dtdeath IS DISTINCT FROM t.dtdeath THEN '`dtdeath`=' || CASE WHEN s.dtdeath IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtdeath AS VARCHAR) || '''' END END,
    CASE WHEN s.bmale IS DISTINCT FROM t.bmale THEN '`bmale`=' || CASE WHEN s.bmale IS NULL THEN 'NULL' ELSE CASE WHEN s.bmale THEN '1' ELSE '0' END END END,
    CASE WHEN s.strdescription IS DISTINCT FROM t.strdescription THEN '`strdescription`=' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END) || ' WHERE `nid`=' || CASE WHEN s.nid IS NULL THEN 'NULL' ELSE CAST(s.nid AS VARCHAR) END || ';' FROM person_s s JOIN person_t t ON s.nid = t.nid WHERE s.strname IS DISTINCT FROM t.strname OR s.dtbirth IS DISTINCT FROM t.dtbirth OR s.dtdeath IS DISTINCT FROM t.dtdeath OR s.bmale IS DISTINCT FROM t.bmale OR s.strdescription IS DISTINCT FROM t.strdescription
UNION ALL
SELECT 'person', 'insert', '(' || CASE WHEN s.nid IS NULL THEN 'NULL' ELSE CAST(s.nid AS VARCHAR) END || ',' || CASE WHEN s.strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.dtbirth IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtbirth AS VARCHAR) || '''' END || ',' || CASE WHEN s.dtdeath IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtdeath AS VARCHAR) || '''' END || ',' || CASE WHEN s.bmale IS NULL THEN 'NULL' ELSE CASE WHEN s.bmale THEN '1' ELSE '0' END END || ',' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ')' FROM person_s s ANTI JOIN person_t t USING (nid)
UNION ALL
SELECT 'channel' AS table_name, 'delete' AS section, 'DELETE FROM `channel` WHERE `nid`=' || CASE WHEN t.nid IS NULL THEN 'NULL' ELSE CAST(t.nid AS VARCHAR) END || ';' AS text FROM channel_t t ANTI JOIN channel_s s USING (nid)
UNION ALL
SELECT 'channel', 'update', 'UPDATE `channel` SET ' || concat_ws(',',
    CASE WHEN s.ncategoryid IS DISTINCT FROM t.ncategoryid THEN '`ncategoryid`=' || CASE WHEN s.ncategoryid IS NULL THEN 'NULL' ELSE CAST(s.ncategoryid AS VARCHAR) END END,
    CASE WHEN s.strdescription IS DISTINCT FROM t.strdescription THEN '`strdescription`=' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.stremail IS DISTINCT FROM t.stremail THEN '`stremail`=' || CASE WHEN s.stremail IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.stremail, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strimagepath IS DISTINCT FROM t.strimagepath THEN '`strimagepath`=' || CASE WHEN s.strimagepath IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strimagepath, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strname IS DISTINCT FROM t.strname THEN '`strname`=' || CASE WHEN s.strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strpostaladdress IS DISTINCT FROM t.strpostaladdress THEN '`strpostaladdress`=' || CASE WHEN s.strpostaladdress IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strpostaladdress, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strtelephone IS DISTINCT FROM t.strtelephone THEN '`strtelephone`=' || CASE WHEN s.strtelephone IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strtelephone, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strwebsiteurl IS DISTINCT FROM t.strwebsiteurl THEN '`strwebsiteurl`=' || CASE WHEN s.strwebsiteurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strwebsiteurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.norderingno IS DISTINCT FROM t.norderingno THEN '`norderingno`=' || CASE WHEN s.norderingno IS NULL THEN 'NULL' ELSE CAST(s.norderingno AS VARCHAR) END END,
    CASE WHEN s.bincludeinlibrarysearch IS DISTINCT FROM t.bincludeinlibrarysearch THEN '`bincludeinlibrarysearch`=' || CASE WHEN s.bincludeinlibrarysearch IS NULL THEN 'NULL' ELSE CASE WHEN s.bincludeinlibrarysearch THEN '1' ELSE '0' END END END,
    CASE WHEN s.strshortname IS DISTINCT FROM t.strshortname THEN '`strshortname`=' || CASE WHEN s.strshortname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strshortname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.ncountryid IS DISTINCT FROM t.ncountryid THEN '`ncountryid`=' || CASE WHEN s.ncountryid IS NULL THEN 'NULL' ELSE CAST(s.ncountryid AS VARCHAR) END END,
    CASE WHEN s.strcountryname IS DISTINCT FROM t.strcountryname THEN '`strcountryname`=' || CASE WHEN s.strcountryname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strcountryname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strshortcountryname IS DISTINCT FROM t.strshortcountryname THEN '`strshortcountryname`=' || CASE WHEN s.strshortcountryname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strshortcountryname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.strwatchliveurl IS DISTINCT FROM t.strwatchliveurl THEN '`strwatchliveurl`=' || CASE WHEN s.strwatchliveurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strwatchliveurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END) || ' WHERE `nid`=' || CASE WHEN s.nid IS NULL THEN 'NULL' ELSE CAST(s.nid AS VARCHAR) END || ';' FROM channel_s s JOIN channel_t t ON s.nid = t.nid WHERE s.ncategoryid IS DISTINCT FROM t.ncategoryid OR s.strdescription IS DISTINCT FROM t.strdescription OR s.stremail IS DISTINCT FROM t.stremail OR s.strimagepath IS DISTINCT FROM t.strimagepath OR s.strname IS DISTINCT FROM t.strname OR s.strpostaladdress IS DISTINCT FROM t.strpostaladdress OR s.strtelephone IS DISTINCT FROM t.strtelephone OR s.strwebsiteurl IS DISTINCT FROM t.strwebsiteurl OR s.norderingno IS DISTINCT FROM t.norderingno OR s.bincludeinlibrarysearch IS DISTINCT FROM t.bincludeinlibrarysearch OR s.strshortname IS DISTINCT FROM t.strshortname OR s.ncountryid IS DISTINCT FROM t.ncountryid OR s.strcountryname IS DISTINCT FROM t.strcountryname OR s.strshortcountryname IS DISTINCT FROM t.strshortcountryname OR s.strwatchliveurl IS DISTINCT FROM t.strwatchliveurl
UNION ALL
SELECT 'channel', 'insert', '(' || CASE WHEN s.ncategoryid IS NULL THEN 'NULL' ELSE CAST(s.ncategoryid AS VARCHAR) END || ',' || CASE WHEN s.nid IS NULL THEN 'NULL' ELSE CAST(s.nid AS VARCHAR) END || ',' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.stremail IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.stremail, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strimagepath IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strimagepath, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strpostaladdress IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strpostaladdress, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strtelephone IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strtelephone, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strwebsiteurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strwebsiteurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.norderingno IS NULL THEN 'NULL' ELSE CAST(s.norderingno AS VARCHAR) END || ',' || CASE WHEN s.bincludeinlibrarysearch IS NULL THEN 'NULL' ELSE CASE WHEN s.bincludeinlibrarysearch THEN '1' ELSE '0' END END || ',' || CASE WHEN s.strshortname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strshortname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.ncountryid IS NULL THEN 'NULL' ELSE CAST(s.ncountryid AS VARCHAR) END || ',' || CASE WHEN s.strcountryname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strcountryname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strshortcountryname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strshortcountryname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.strwatchliveurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strwatchliveurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ')' FROM channel_s s ANTI JOIN channel_t t USING (nid)
UNION ALL
SELECT 'schedule' AS table_name, 'delete' AS section, 'DELETE FROM `schedule` WHERE `nscheduleid`=' || CASE WHEN t.nscheduleid IS NULL THEN 'NULL' ELSE CAST(t.nscheduleid AS VARCHAR) END || ';' AS text FROM schedule_t t ANTI JOIN schedule_s s USING (nscheduleid)
UNION ALL
SELECT 'schedule', 'update', 'UPDATE `schedule` SET ' || concat_ws(',',
    CASE WHEN s.nchannelid IS DISTINCT FROM t.nchannelid THEN '`nchannelid`=' || CASE WHEN s.nchannelid IS NULL THEN 'NULL' ELSE CAST(s.nchannelid AS VARCHAR) END END,
    CASE WHEN s.nprogrammeid IS DISTINCT FROM t.nprogrammeid THEN '`nprogrammeid`=' || CASE WHEN s.nprogrammeid IS NULL THEN 'NULL' ELSE CAST(s.nprogrammeid AS VARCHAR) END END,
    CASE WHEN s.strdescription IS DISTINCT FROM t.strdescription THEN '`strdescription`=' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.dtstart IS DISTINCT FROM t.dtstart THEN '`dtstart`=' || CASE WHEN s.dtstart IS NULL THEN 'NULL' ELSE '''' || strftime(s.dtstart, '%Y-%m-%d %H:%M:%S.%f') || '''' END END,
    CASE WHEN s.dtend IS DISTINCT FROM t.dtend THEN '`dtend`=' || CASE WHEN s.dtend IS NULL THEN 'NULL' ELSE '''' || strftime(s.dtend, '%Y-%m-%d %H:%M:%S.%f') || '''' END END,
    CASE WHEN s.dtmodified IS DISTINCT FROM t.dtmodified THEN '`dtmodified`=' || CASE WHEN s.dtmodified IS NULL THEN 'NULL' ELSE '''' || strftime(s.dtmodified, '%Y-%m-%d %H:%M:%S.%f') || '''' END END) || ' WHERE `nscheduleid`=' || CASE WHEN s.nscheduleid IS NULL THEN 'NULL' ELSE CAST(s.nscheduleid AS VARCHAR) END || ';' FROM schedule_s s JOIN schedule_t t ON s.nscheduleid = t.nscheduleid WHERE s.nchannelid IS DISTINCT FROM t.nchannelid OR s.nprogrammeid IS DISTINCT FROM t.nprogrammeid OR s.strdescription IS DISTINCT FROM t.strdescription OR s.dtstart IS DISTINCT FROM t.dtstart OR s.dtend IS DISTINCT FROM t.dtend OR s.dtmodified IS DISTINCT FROM t.dtmodified
UNION ALL
SELECT 'schedule', 'insert', '(' || CASE WHEN s.nscheduleid IS NULL THEN 'NULL' ELSE CAST(s.nscheduleid AS VARCHAR) END || ',' || CASE WHEN s.nchannelid IS NULL THEN 'NULL' ELSE CAST(s.nchannelid AS VARCHAR) END || ',' || CASE WHEN s.nprogrammeid IS NULL THEN 'NULL' ELSE CAST(s.nprogrammeid AS VARCHAR) END || ',' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.dtstart IS NULL THEN 'NULL' ELSE '''' || strftime(s.dtstart, '%Y-%m-%d %H:%M:%S.%f') || '''' END || ',' || CASE WHEN s.dtend IS NULL THEN 'NULL' ELSE '''' || strftime(s.dtend, '%Y-%m-%d %H:%M:%S.%f') || '''' END || ',' || CASE WHEN s.dtmodified IS NULL THEN 'NULL' ELSE '''' || strftime(s.dtmodified, '%Y-%m-%d %H:%M:%S.%f') || '''' END || ')' FROM schedule_s s ANTI JOIN schedule_t t USING (nscheduleid)
UNION ALL
SELECT 'schedule_person' AS table_name, 'delete' AS section, 'DELETE FROM `schedule_person` WHERE `nscheduleid`=' || CASE WHEN t.nscheduleid IS NULL THEN 'NULL' ELSE CAST(t.nscheduleid AS VARCHAR) END || ' AND `npersonid`=' || CASE WHEN t.npersonid IS NULL THEN 'NULL' ELSE CAST(t.npersonid AS VARCHAR) END || ' AND `ntype`=' || CASE WHEN t.ntype IS NULL THEN 'NULL' ELSE CAST(t.ntype AS VARCHAR) END || ';' AS text FROM schedule_person_t t ANTI JOIN schedule_person_s s USING (nscheduleid, npersonid, ntype)
UNION ALL
SELECT 'schedule_person', 'update', 'UPDATE `schedule_person` SET ' || concat_ws(',',
    CASE WHEN s.norder IS DISTINCT FROM t.norder THEN '`norder`=' || CASE WHEN s.norder IS NULL THEN 'NULL' ELSE CAST(s.norder AS VARCHAR) END END,
    CASE WHEN s.strrole IS DISTINCT FROM t.strrole THEN '`strrole`=' || CASE WHEN s.strrole IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strrole, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END) || ' WHERE `nscheduleid`=' || CASE WHEN s.nscheduleid IS NULL THEN 'NULL' ELSE CAST(s.nscheduleid AS VARCHAR) END || ' AND `npersonid`=' || CASE WHEN s.npersonid IS NULL THEN 'NULL' ELSE CAST(s.npersonid AS VARCHAR) END || ' AND `ntype`=' || CASE WHEN s.ntype IS NULL THEN 'NULL' ELSE CAST(s.ntype AS VARCHAR) END || ';' FROM schedule_person_s s JOIN schedule_person_t t ON s.nscheduleid = t.nscheduleid AND s.npersonid = t.npersonid AND s.ntype = t.ntype WHERE s.norder IS DISTINCT FROM t.norder OR s.strrole IS DISTINCT FROM t.strrole
UNION ALL
SELECT 'schedule_person', 'insert', '(' || CASE WHEN s.nscheduleid IS NULL THEN 'NULL' ELSE CAST(s.nscheduleid AS VARCHAR) END || ',' || CASE WHEN s.npersonid IS NULL THEN 'NULL' ELSE CAST(s.npersonid AS VARCHAR) END || ',' || CASE WHEN s.ntype IS NULL THEN 'NULL' ELSE CAST(s.ntype AS VARCHAR) END || ',' || CASE WHEN s.norder IS NULL THEN 'NULL' ELSE CAST(s.norder AS VARCHAR) END || ',' || CASE WHEN s.strrole IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strrole, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ')' FROM schedule_person_s s ANTI JOIN schedule_person_t t USING (nscheduleid, npersonid, ntype)
UNION ALL
SELECT 'programme_keyword' AS table_name, 'delete' AS section, 'DELETE FROM `programme_keyword` WHERE `nprogrammeid`=' || CASE WHEN t.nprogrammeid IS NULL THEN 'NULL' ELSE CAST(t.nprogrammeid AS VARCHAR) END || ' AND `nkeywordid`=' || CASE WHEN t.nkeywordid IS NULL THEN 'NULL' ELSE CAST(t.nkeywordid AS VARCHAR) END || ';' AS text FROM programme_keyword_t t ANTI JOIN programme_keyword_s s USING (nprogrammeid, nkeywordid)
UNION ALL
SELECT 'programme_keyword', 'insert', '(' || CASE WHEN s.nprogrammeid IS NULL THEN 'NULL' ELSE CAST(s.nprogrammeid AS VARCHAR) END || ',' || CASE WHEN s.nkeywordid IS NULL THEN 'NULL' ELSE CAST(s.nkeywordid AS VARCHAR) END || ')' FROM programme_keyword_s s ANTI JOIN programme_keyword_t t USING (nprogrammeid, nkeywordid)
