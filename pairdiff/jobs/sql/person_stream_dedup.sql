-- Each distinct export person row once.
SELECT DISTINCT * FROM person_new
