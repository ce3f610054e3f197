-- Distinct export person rows whose nid occurs in the live copy, with the SHA-1 of the nid.
SELECT DISTINCT sha1(CAST(nid AS VARCHAR)) AS key_hash, * FROM person_new s
WHERE EXISTS (SELECT 1 FROM person_live t WHERE t.nid = s.nid)
