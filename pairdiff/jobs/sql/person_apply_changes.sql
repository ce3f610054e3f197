-- Live person table after applying the changes; conflicting nids keep their live rows.
WITH s AS (SELECT DISTINCT * FROM person_new), t AS (SELECT DISTINCT * FROM person_live),
bad AS (SELECT nid FROM s WHERE nid IS NOT NULL GROUP BY nid HAVING count(*) > 1
        UNION SELECT nid FROM t WHERE nid IS NOT NULL GROUP BY nid HAVING count(*) > 1)
SELECT * FROM s WHERE nid IS NULL OR nid NOT IN (SELECT nid FROM bad)
UNION ALL SELECT * FROM t WHERE nid IN (SELECT nid FROM bad)
