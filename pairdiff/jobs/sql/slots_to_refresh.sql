-- Slots whose own row, channel, credits, credited people or programme keywords changed.
WITH
pn AS (SELECT DISTINCT * FROM person_new WHERE nid IS NOT NULL), pl AS (SELECT DISTINCT * FROM person_live WHERE nid IS NOT NULL),
cn AS (SELECT DISTINCT * FROM channel_new WHERE nid IS NOT NULL), cl AS (SELECT DISTINCT * FROM channel_live WHERE nid IS NOT NULL),
sn AS (SELECT DISTINCT * FROM schedule_new WHERE nscheduleid IS NOT NULL), sl AS (SELECT DISTINCT * FROM schedule_live WHERE nscheduleid IS NOT NULL),
rn AS (SELECT DISTINCT * FROM schedule_person_new WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
rl AS (SELECT DISTINCT * FROM schedule_person_live WHERE nscheduleid IS NOT NULL AND npersonid IS NOT NULL AND ntype IS NOT NULL),
kn AS (SELECT DISTINCT * FROM programme_keyword_new WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
kl AS (SELECT DISTINCT * FROM programme_keyword_live WHERE nprogrammeid IS NOT NULL AND nkeywordid IS NOT NULL),
person AS (SELECT DISTINCT nid FROM ((FROM pn EXCEPT FROM pl) UNION ALL (FROM pl EXCEPT FROM pn))),
torn_person AS (SELECT nid FROM pn GROUP BY nid HAVING count(*) > 1 UNION SELECT nid FROM pl GROUP BY nid HAVING count(*) > 1),
channel AS (SELECT DISTINCT nid FROM ((FROM cn EXCEPT FROM cl) UNION ALL (FROM cl EXCEPT FROM cn))),
torn_channel AS (SELECT nid FROM cn GROUP BY nid HAVING count(*) > 1 UNION SELECT nid FROM cl GROUP BY nid HAVING count(*) > 1),
slot AS (SELECT DISTINCT nscheduleid FROM ((FROM sn EXCEPT FROM sl) UNION ALL (FROM sl EXCEPT FROM sn))),
torn_slot AS (SELECT nscheduleid FROM sn GROUP BY 1 HAVING count(*) > 1 UNION SELECT nscheduleid FROM sl GROUP BY 1 HAVING count(*) > 1),
torn_credit AS (SELECT nscheduleid, npersonid, ntype FROM rn GROUP BY ALL HAVING count(*) > 1
  UNION SELECT nscheduleid, npersonid, ntype FROM rl GROUP BY ALL HAVING count(*) > 1),
credit AS (SELECT DISTINCT nscheduleid FROM (SELECT nscheduleid, npersonid, ntype FROM ((FROM rn EXCEPT FROM rl) UNION ALL (FROM rl EXCEPT FROM rn))
  EXCEPT FROM torn_credit)),
keyword AS (SELECT DISTINCT nprogrammeid FROM ((FROM kn EXCEPT FROM kl) UNION ALL (FROM kl EXCEPT FROM kn))),
flagged AS (SELECT DISTINCT s.nscheduleid,
  s.nscheduleid IN (SELECT nscheduleid FROM slot EXCEPT FROM torn_slot) AS slot_changed,
  coalesce(s.nchannelid IN (SELECT nid FROM channel EXCEPT FROM torn_channel), false) AS channel_changed,
  s.nscheduleid IN (FROM credit) AS credits_changed,
  s.nscheduleid IN (SELECT nscheduleid FROM schedule_person_new
    WHERE nscheduleid IS NOT NULL AND npersonid IN (SELECT nid FROM person EXCEPT FROM torn_person)) AS people_changed,
  coalesce(s.nprogrammeid IN (FROM keyword), false) AS keywords_changed
  FROM schedule_new s)
SELECT * FROM flagged WHERE slot_changed OR channel_changed OR credits_changed OR people_changed OR keywords_changed
