-- Million-id ranges whose count or MD5 slice sums differ between person_new and person_live.
WITH hs AS (SELECT left((CASE WHEN nid < 0 THEN '-' ELSE '+' END) ||
    (CASE WHEN length(CAST(abs(nid) AS VARCHAR)) >= 12 THEN CAST(abs(nid) AS VARCHAR) ELSE lpad(CAST(abs(nid) AS VARCHAR), 12, '0') END), 7) AS bucket,
  md5(concat_ws(',', CAST(nid AS VARCHAR), strname)) AS h FROM person_new),
ht AS (SELECT left((CASE WHEN nid < 0 THEN '-' ELSE '+' END) ||
    (CASE WHEN length(CAST(abs(nid) AS VARCHAR)) >= 12 THEN CAST(abs(nid) AS VARCHAR) ELSE lpad(CAST(abs(nid) AS VARCHAR), 12, '0') END), 7) AS bucket,
  md5(concat_ws(',', CAST(nid AS VARCHAR), strname)) AS h FROM person_live),
a AS (SELECT bucket, count(*) AS cnt,
  sum(('0x' || substr(h, 1, 8))::BIGINT) AS s1, sum(('0x' || substr(h, 9, 8))::BIGINT) AS s2,
  sum(('0x' || substr(h, 17, 8))::BIGINT) AS s3, sum(('0x' || substr(h, 25, 8))::BIGINT) AS s4 FROM hs GROUP BY bucket),
b AS (SELECT bucket, count(*) AS cnt,
  sum(('0x' || substr(h, 1, 8))::BIGINT) AS s1, sum(('0x' || substr(h, 9, 8))::BIGINT) AS s2,
  sum(('0x' || substr(h, 17, 8))::BIGINT) AS s3, sum(('0x' || substr(h, 25, 8))::BIGINT) AS s4 FROM ht GROUP BY bucket)
SELECT coalesce(a.bucket, b.bucket) AS bucket, coalesce(a.cnt, 0) AS src_cnt, coalesce(b.cnt, 0) AS tgt_cnt,
  CAST(a.s1 AS VARCHAR) || CAST(a.s2 AS VARCHAR) || CAST(a.s3 AS VARCHAR) || CAST(a.s4 AS VARCHAR) AS src_sig,
  CAST(b.s1 AS VARCHAR) || CAST(b.s2 AS VARCHAR) || CAST(b.s3 AS VARCHAR) || CAST(b.s4 AS VARCHAR) AS tgt_sig
FROM a FULL OUTER JOIN b ON a.bucket = b.bucket
WHERE a.cnt IS DISTINCT FROM b.cnt OR a.s1 IS DISTINCT FROM b.s1 OR a.s2 IS DISTINCT FROM b.s2
  OR a.s3 IS DISTINCT FROM b.s3 OR a.s4 IS DISTINCT FROM b.s4
