WITH slots AS (SELECT DISTINCT * FROM schedule_new),
changes AS (
  SELECT nchannelid, t, sum(n) AS n FROM (
    SELECT nchannelid, dtstart AS t, 1 AS n FROM slots WHERE dtend > dtstart
    UNION ALL
    SELECT nchannelid, dtend AS t, -1 AS n FROM slots WHERE dtend > dtstart)
  GROUP BY ALL HAVING sum(n) <> 0),
stretches AS (
  SELECT nchannelid, t AS from_time, lead(t) OVER w AS to_time, (sum(n) OVER w)::BIGINT AS slots
  FROM changes WINDOW w AS (PARTITION BY nchannelid ORDER BY t))
SELECT * FROM stretches WHERE to_time IS NOT NULL AND slots <> 1
