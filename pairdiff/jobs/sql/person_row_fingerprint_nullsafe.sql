-- SHA-1 of the hyphen-joined person row, each null written as #~NULL~#.
SELECT nid, sha1(concat_ws('-', coalesce(CAST(nid AS VARCHAR), '#~NULL~#'), coalesce(strname, '#~NULL~#'),
  coalesce(CAST(dtbirth AS VARCHAR), '#~NULL~#'), coalesce(CAST(dtdeath AS VARCHAR), '#~NULL~#'),
  coalesce(CASE WHEN bmale THEN '1' WHEN NOT bmale THEN '0' END, '#~NULL~#'),
  coalesce(strdescription, '#~NULL~#'))) AS fingerprint
FROM person_new
