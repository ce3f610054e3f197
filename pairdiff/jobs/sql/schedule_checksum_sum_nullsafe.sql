-- Row count and MD5 slice sums of schedule_new, nulls written #NULL#.
WITH h AS (SELECT md5(concat_ws('/##/', coalesce(CAST(nscheduleid AS VARCHAR), '#NULL#'), coalesce(strdescription, '#NULL#'),
  coalesce(strftime(dtstart, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'), coalesce(strftime(dtend, '%Y-%m-%d %H:%M:%S.%f'), '#NULL#'))) AS h
  FROM schedule_new),
a AS (SELECT count(*) AS cnt,
  coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
  coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
  FROM h)
SELECT cnt, s1, s2, s3, s4, CAST(s1 AS VARCHAR) || CAST(s2 AS VARCHAR) || CAST(s3 AS VARCHAR) || CAST(s4 AS VARCHAR) AS sig FROM a
