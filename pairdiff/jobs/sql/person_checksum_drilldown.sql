-- nids whose multiset of whole rows differs between export and live, with row counts per side.
WITH a AS (SELECT *, count(*) AS c FROM person_new GROUP BY ALL),
b AS (SELECT *, count(*) AS c FROM person_live GROUP BY ALL),
d AS (SELECT DISTINCT coalesce(a.nid, b.nid) AS nid FROM a FULL OUTER JOIN b
  ON a.nid IS NOT DISTINCT FROM b.nid AND a.strname IS NOT DISTINCT FROM b.strname AND a.dtbirth IS NOT DISTINCT FROM b.dtbirth
  AND a.dtdeath IS NOT DISTINCT FROM b.dtdeath AND a.bmale IS NOT DISTINCT FROM b.bmale
  AND a.strdescription IS NOT DISTINCT FROM b.strdescription
  WHERE coalesce(a.c, 0) <> coalesce(b.c, 0))
SELECT nid, (SELECT count(*) FROM person_new p WHERE p.nid = d.nid) AS src_rows,
  (SELECT count(*) FROM person_live p WHERE p.nid = d.nid) AS tgt_rows FROM d
