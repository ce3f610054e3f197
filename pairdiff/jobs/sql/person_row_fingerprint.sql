-- SHA-1 of the hyphen-joined person row, nulls skipped.
SELECT nid, sha1(concat_ws('-', CAST(nid AS VARCHAR), strname, CAST(dtbirth AS VARCHAR), CAST(dtdeath AS VARCHAR),
  CASE WHEN bmale THEN '1' WHEN NOT bmale THEN '0' END, strdescription)) AS fingerprint
FROM person_new
