-- Per million-id range of person_new: count, smallest nid and MD5 slice sums over nid and strname.
WITH h AS (SELECT nid, left((CASE WHEN nid < 0 THEN '-' ELSE '+' END) ||
    (CASE WHEN length(CAST(abs(nid) AS VARCHAR)) >= 12 THEN CAST(abs(nid) AS VARCHAR) ELSE lpad(CAST(abs(nid) AS VARCHAR), 12, '0') END), 7) AS bucket,
  md5(concat_ws(',', CAST(nid AS VARCHAR), strname)) AS h FROM person_new),
a AS (SELECT bucket, count(*) AS cnt, min(nid) AS min_nid,
  sum(('0x' || substr(h, 1, 8))::BIGINT) AS s1, sum(('0x' || substr(h, 9, 8))::BIGINT) AS s2,
  sum(('0x' || substr(h, 17, 8))::BIGINT) AS s3, sum(('0x' || substr(h, 25, 8))::BIGINT) AS s4
  FROM h GROUP BY bucket)
SELECT *, CAST(s1 AS VARCHAR) || CAST(s2 AS VARCHAR) || CAST(s3 AS VARCHAR) || CAST(s4 AS VARCHAR) AS sig FROM a
