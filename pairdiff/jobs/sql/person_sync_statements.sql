-- The person sync statements: DELETE and UPDATE statements, and one VALUES tuple per inserted row.
WITH s0 AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL),
t0 AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
bad AS (SELECT nid FROM s0 GROUP BY nid HAVING count(*) > 1 UNION SELECT nid FROM t0 GROUP BY nid HAVING count(*) > 1),
s1 AS (SELECT * FROM s0 WHERE nid NOT IN (SELECT nid FROM bad)),
t1 AS (SELECT * FROM t0 WHERE nid NOT IN (SELECT nid FROM bad))
SELECT 'delete' AS section, 'DELETE FROM `person` WHERE `nid`=' || CAST(t.nid AS VARCHAR) || ';' AS text
FROM t1 t WHERE t.nid NOT IN (SELECT nid FROM s1)
UNION ALL
SELECT 'update', 'UPDATE `person` SET ' || concat_ws(',',
    CASE WHEN s.strname IS DISTINCT FROM t.strname THEN '`strname`=' || CASE WHEN s.strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END,
    CASE WHEN s.dtbirth IS DISTINCT FROM t.dtbirth THEN '`dtbirth`=' || CASE WHEN s.dtbirth IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtbirth AS VARCHAR) || '''' END END,
    CASE WHEN s.dtdeath IS DISTINCT FROM t.dtdeath THEN '`dtdeath`=' || CASE WHEN s.dtdeath IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtdeath AS VARCHAR) || '''' END END,
    CASE WHEN s.bmale IS DISTINCT FROM t.bmale THEN '`bmale`=' || CASE WHEN s.bmale IS NULL THEN 'NULL' ELSE CASE WHEN s.bmale THEN '1' ELSE '0' END END END,
    CASE WHEN s.strdescription IS DISTINCT FROM t.strdescription THEN '`strdescription`=' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END END) || ' WHERE `nid`=' || CAST(s.nid AS VARCHAR) || ';'
FROM s1 s JOIN t1 t ON s.nid = t.nid
WHERE s.strname IS DISTINCT FROM t.strname OR s.dtbirth IS DISTINCT FROM t.dtbirth OR s.dtdeath IS DISTINCT FROM t.dtdeath
  OR s.bmale IS DISTINCT FROM t.bmale OR s.strdescription IS DISTINCT FROM t.strdescription
UNION ALL
SELECT 'insert', '(' || CASE WHEN s.nid IS NULL THEN 'NULL' ELSE CAST(s.nid AS VARCHAR) END || ',' || CASE WHEN s.strname IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strname, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ',' || CASE WHEN s.dtbirth IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtbirth AS VARCHAR) || '''' END || ',' || CASE WHEN s.dtdeath IS NULL THEN 'NULL' ELSE '''' || CAST(s.dtdeath AS VARCHAR) || '''' END || ',' || CASE WHEN s.bmale IS NULL THEN 'NULL' ELSE CASE WHEN s.bmale THEN '1' ELSE '0' END END || ',' || CASE WHEN s.strdescription IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(replace(replace(replace(s.strdescription, '\', '\\'), chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), '''', '\'''), '"', '\"'), chr(26), '\Z') || '''' END || ')'
FROM s1 s WHERE s.nid NOT IN (SELECT nid FROM t1)
