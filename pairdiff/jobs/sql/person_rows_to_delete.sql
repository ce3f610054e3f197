-- Distinct live person nids absent from the export.
SELECT DISTINCT nid FROM person_live t
WHERE nid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person_new s WHERE s.nid = t.nid)
