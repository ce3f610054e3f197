-- Row count and SHA-1 slice sums of channel_new over nid and strname.
WITH h AS (SELECT sha1(concat_ws('/##/', CAST(nid AS VARCHAR), strname)) AS h FROM channel_new),
a AS (SELECT count(*) AS cnt,
  coalesce(sum(('0x' || substr(h, 1, 8))::BIGINT), 0) AS s1, coalesce(sum(('0x' || substr(h, 9, 8))::BIGINT), 0) AS s2,
  coalesce(sum(('0x' || substr(h, 17, 8))::BIGINT), 0) AS s3, coalesce(sum(('0x' || substr(h, 25, 8))::BIGINT), 0) AS s4
  FROM h)
SELECT cnt, s1, s2, s3, s4, CAST(s1 AS VARCHAR) || CAST(s2 AS VARCHAR) || CAST(s3 AS VARCHAR) || CAST(s4 AS VARCHAR) AS sig FROM a
