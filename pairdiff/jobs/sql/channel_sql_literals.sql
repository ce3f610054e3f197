-- Every cell of channel_new as a MySQL literal.
SELECT
  CASE WHEN ncategoryid IS NULL THEN 'NULL' ELSE CAST(ncategoryid AS VARCHAR) END AS ncategoryid,
  CASE WHEN nid IS NULL THEN 'NULL' ELSE CAST(nid AS VARCHAR) END AS nid,
  CASE WHEN strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strdescription,
  CASE WHEN stremail IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(stremail, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS stremail,
  CASE WHEN strimagepath IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strimagepath, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strimagepath,
  CASE WHEN strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strname,
  CASE WHEN strpostaladdress IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strpostaladdress, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strpostaladdress,
  CASE WHEN strtelephone IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strtelephone, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strtelephone,
  CASE WHEN strwebsiteurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strwebsiteurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strwebsiteurl,
  CASE WHEN norderingno IS NULL THEN 'NULL' ELSE CAST(norderingno AS VARCHAR) END AS norderingno,
  CASE WHEN bincludeinlibrarysearch IS NULL THEN 'NULL' ELSE CASE WHEN bincludeinlibrarysearch THEN '1' ELSE '0' END END AS bincludeinlibrarysearch,
  CASE WHEN strshortname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strshortname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strshortname,
  CASE WHEN ncountryid IS NULL THEN 'NULL' ELSE CAST(ncountryid AS VARCHAR) END AS ncountryid,
  CASE WHEN strcountryname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strcountryname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strcountryname,
  CASE WHEN strshortcountryname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strshortcountryname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strshortcountryname,
  CASE WHEN strwatchliveurl IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(strwatchliveurl, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END AS strwatchliveurl
FROM channel_new
