-- One UPDATE per changed channel, setting changed columns and filtering on nid and the old short name.
WITH s AS (SELECT DISTINCT * FROM channel_new WHERE nid IS NOT NULL),
t AS (SELECT DISTINCT * FROM channel_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s GROUP BY nid HAVING count(*) > 1 UNION SELECT nid FROM t GROUP BY nid HAVING count(*) > 1),
j AS (SELECT s.nid, concat_ws(',',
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
    CASE WHEN s.strwatchliveurl IS DISTINCT FROM t.strwatchliveurl THEN '`strwatchliveurl`=' || CASE WHEN s.strwatchliveurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strwatchliveurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END) AS sets,
    CASE WHEN t.strshortname IS NULL THEN '`strshortname` IS NULL' ELSE '`strshortname`=' || CASE WHEN t.strshortname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(t.strshortname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END AS u
  FROM s JOIN t ON s.nid = t.nid WHERE s.nid NOT IN (SELECT nid FROM bad))
SELECT nid, 'UPDATE `channel` SET ' || sets || ' WHERE `nid`=' || CAST(nid AS VARCHAR) || ' AND ' || u || ';' AS statement
FROM j WHERE sets <> ''
