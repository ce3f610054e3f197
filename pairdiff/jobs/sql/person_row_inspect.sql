-- Live rows of nid 100017 beside their plain and sentinel hash strings.
SELECT *, concat_ws('-', CAST(nid AS VARCHAR), CAST(dtdeath AS VARCHAR), strname) AS plain,
  concat_ws('-', CAST(nid AS VARCHAR), coalesce(CAST(dtdeath AS VARCHAR), '#~NULL~#')) AS sentinel
FROM person_live WHERE nid = 100017
