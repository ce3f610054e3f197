-- Row fingerprints of distinct source and target rows sharing a nid.
WITH s AS (SELECT DISTINCT * FROM person_new), t AS (SELECT DISTINCT * FROM person_live)
SELECT s.nid,
  sha1(concat_ws('-', CAST(s.nid AS VARCHAR), s.strname, CAST(s.dtbirth AS VARCHAR), CAST(s.dtdeath AS VARCHAR),
    CASE WHEN s.bmale THEN '1' WHEN NOT s.bmale THEN '0' END, s.strdescription)) AS src_fingerprint,
  sha1(concat_ws('-', CAST(t.nid AS VARCHAR), t.strname, CAST(t.dtbirth AS VARCHAR), CAST(t.dtdeath AS VARCHAR),
    CASE WHEN t.bmale THEN '1' WHEN NOT t.bmale THEN '0' END, t.strdescription)) AS tgt_fingerprint
FROM s JOIN t ON s.nid = t.nid
