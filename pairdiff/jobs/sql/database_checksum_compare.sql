-- Whole-table MD5 slice-sum signatures of every export and live table, side by side.
SELECT 'person' AS table_name, a.cnt AS src_cnt, a.s1 AS src_s1, a.s2 AS src_s2, a.s3 AS src_s3, a.s4 AS src_s4,
  b.cnt AS tgt_cnt, b.s1 AS tgt_s1, b.s2 AS tgt_s2, b.s3 AS tgt_s3, b.s4 AS tgt_s4,
  a.cnt = b.cnt AND a.s1 = b.s1 AND a.s2 = b.s2 AND a.s3 = b.s3 AND a.s4 = b.s4 AS same
FROM (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nid AS VARCHAR), '#NULL#'), coalesce(strname, '#NULL#'), coalesce(CAST(dtbirth AS VARCHAR), '#NULL#'), coalesce(CAST(dtdeath AS VARCHAR), '#NULL#'), coalesce(CASE WHEN bmale THEN '1' WHEN NOT bmale THEN '0' END, '#NULL#'), coalesce(strdescription, '#NULL#'))) AS h FROM person_new)) a, (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nid AS VARCHAR), '#NULL#'), coalesce(strname, '#NULL#'), coalesce(CAST(dtbirth AS VARCHAR), '#NULL#'), coalesce(CAST(dtdeath AS VARCHAR), '#NULL#'), coalesce(CASE WHEN bmale THEN '1' WHEN NOT bmale THEN '0' END, '#NULL#'), coalesce(strdescription, '#NULL#'))) AS h FROM person_live)) b
UNION ALL
SELECT 'channel' AS table_name, a.cnt AS src_cnt, a.s1 AS src_s1, a.s2 AS src_s2, a.s3 AS src_s3, a.s4 AS src_s4,
  b.cnt AS tgt_cnt, b.s1 AS tgt_s1, b.s2 AS tgt_s2, b.s3 AS tgt_s3, b.s4 AS tgt_s4,
  a.cnt = b.cnt AND a.s1 = b.s1 AND a.s2 = b.s2 AND a.s3 = b.s3 AND a.s4 = b.s4 AS same
FROM (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(ncategoryid AS VARCHAR), '#NULL#'), coalesce(CAST(nid AS VARCHAR), '#NULL#'), coalesce(strdescription, '#NULL#'), coalesce(stremail, '#NULL#'), coalesce(strimagepath, '#NULL#'), coalesce(strname, '#NULL#'), coalesce(strpostaladdress, '#NULL#'), coalesce(strtelephone, '#NULL#'), coalesce(strwebsiteurl, '#NULL#'), coalesce(CAST(norderingno AS VARCHAR), '#NULL#'), coalesce(CASE WHEN bincludeinlibrarysearch THEN '1' WHEN NOT bincludeinlibrarysearch THEN '0' END, '#NULL#'), coalesce(strshortname, '#NULL#'), coalesce(CAST(ncountryid AS VARCHAR), '#NULL#'), coalesce(strcountryname, '#NULL#'), coalesce(strshortcountryname, '#NULL#'), coalesce(strwatchliveurl, '#NULL#'))) AS h FROM channel_new)) a, (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(ncategoryid AS VARCHAR), '#NULL#'), coalesce(CAST(nid AS VARCHAR), '#NULL#'), coalesce(strdescription, '#NULL#'), coalesce(stremail, '#NULL#'), coalesce(strimagepath, '#NULL#'), coalesce(strname, '#NULL#'), coalesce(strpostaladdress, '#NULL#'), coalesce(strtelephone, '#NULL#'), coalesce(strwebsiteurl, '#NULL#'), coalesce(CAST(norderingno AS VARCHAR), '#NULL#'), coalesce(CASE WHEN bincludeinlibrarysearch THEN '1' WHEN NOT bincludeinlibrarysearch THEN '0' END, '#NULL#'), coalesce(strshortname, '#NULL#'), coalesce(CAST(ncountryid AS VARCHAR), '#NULL#'), coalesce(strcountryname, '#NULL#'), coalesce(strshortcountryname, '#NULL#'), coalesce(strwatchliveurl, '#NULL#'))) AS h FROM channel_live)) b
UNION ALL
SELECT 'schedule' AS table_name, a.cnt AS src_cnt, a.s1 AS src_s1, a.s2 AS src_s2, a.s3 AS src_s3, a.s4 AS src_s4,
  b.cnt AS tgt_cnt, b.s1 AS tgt_s1, b.s2 AS tgt_s2, b.s3 AS tgt_s3, b.s4 AS tgt_s4,
  a.cnt = b.cnt AND a.s1 = b.s1 AND a.s2 = b.s2 AND a.s3 = b.s3 AND a.s4 = b.s4 AS same
FROM (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nscheduleid AS VARCHAR), '#NULL#'), coalesce(CAST(nchannelid AS VARCHAR), '#NULL#'), coalesce(CAST(nprogrammeid AS VARCHAR), '#NULL#'), coalesce(strdescription, '#NULL#'), coalesce(strftime(dtstart, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'), coalesce(strftime(dtend, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'), coalesce(strftime(dtmodified, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'))) AS h FROM schedule_new)) a, (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nscheduleid AS VARCHAR), '#NULL#'), coalesce(CAST(nchannelid AS VARCHAR), '#NULL#'), coalesce(CAST(nprogrammeid AS VARCHAR), '#NULL#'), coalesce(strdescription, '#NULL#'), coalesce(strftime(dtstart, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'), coalesce(strftime(dtend, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'), coalesce(strftime(dtmodified, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'))) AS h FROM schedule_live)) b
UNION ALL
SELECT 'schedule_person' AS table_name, a.cnt AS src_cnt, a.s1 AS src_s1, a.s2 AS src_s2, a.s3 AS src_s3, a.s4 AS src_s4,
  b.cnt AS tgt_cnt, b.s1 AS tgt_s1, b.s2 AS tgt_s2, b.s3 AS tgt_s3, b.s4 AS tgt_s4,
  a.cnt = b.cnt AND a.s1 = b.s1 AND a.s2 = b.s2 AND a.s3 = b.s3 AND a.s4 = b.s4 AS same
FROM (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nscheduleid AS VARCHAR), '#NULL#'), coalesce(CAST(npersonid AS VARCHAR), '#NULL#'), coalesce(CAST(ntype AS VARCHAR), '#NULL#'), coalesce(CAST(norder AS VARCHAR), '#NULL#'), coalesce(strrole, '#NULL#'))) AS h FROM schedule_person_new)) a, (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nscheduleid AS VARCHAR), '#NULL#'), coalesce(CAST(npersonid AS VARCHAR), '#NULL#'), coalesce(CAST(ntype AS VARCHAR), '#NULL#'), coalesce(CAST(norder AS VARCHAR), '#NULL#'), coalesce(strrole, '#NULL#'))) AS h FROM schedule_person_live)) b
UNION ALL
SELECT 'programme_keyword' AS table_name, a.cnt AS src_cnt, a.s1 AS src_s1, a.s2 AS src_s2, a.s3 AS src_s3, a.s4 AS src_s4,
  b.cnt AS tgt_cnt, b.s1 AS tgt_s1, b.s2 AS tgt_s2, b.s3 AS tgt_s3, b.s4 AS tgt_s4,
  a.cnt = b.cnt AND a.s1 = b.s1 AND a.s2 = b.s2 AND a.s3 = b.s3 AND a.s4 = b.s4 AS same
FROM (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nprogrammeid AS VARCHAR), '#NULL#'), coalesce(CAST(nkeywordid AS VARCHAR), '#NULL#'))) AS h FROM programme_keyword_new)) a, (SELECT count(*) AS cnt,
    coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
    coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
    FROM (SELECT md5(concat_ws('/##/', coalesce(CAST(nprogrammeid AS VARCHAR), '#NULL#'), coalesce(CAST(nkeywordid AS VARCHAR), '#NULL#'))) AS h FROM programme_keyword_live)) b
