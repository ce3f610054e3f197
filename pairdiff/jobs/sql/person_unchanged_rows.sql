-- Distinct export rows equal (null-safe) to some live row.
SELECT * FROM person_new INTERSECT SELECT * FROM person_live
