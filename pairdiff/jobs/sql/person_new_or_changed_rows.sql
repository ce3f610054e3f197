-- Distinct export rows equal to no live row.
SELECT * FROM person_new EXCEPT SELECT * FROM person_live
