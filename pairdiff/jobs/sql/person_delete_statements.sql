-- One DELETE per live person nid absent from the export.
SELECT nid, 'DELETE FROM `person` WHERE `nid`=' || CAST(nid AS VARCHAR) || ';' AS statement
FROM (SELECT DISTINCT nid FROM person_live t
      WHERE nid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person_new s WHERE s.nid = t.nid))
