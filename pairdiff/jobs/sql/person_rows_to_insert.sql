-- Distinct export person rows whose nid is absent from the live copy.
SELECT DISTINCT * FROM person_new s
WHERE NOT EXISTS (SELECT 1 FROM person_live t WHERE t.nid = s.nid)
