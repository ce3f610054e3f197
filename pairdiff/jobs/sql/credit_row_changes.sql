SELECT 'new' AS side, * FROM (
  SELECT nscheduleid, npersonid, ntype, norder, strrole FROM schedule_person_new
  EXCEPT
  SELECT nscheduleid, npersonid, ntype, norder, strrole FROM schedule_person_live)
UNION ALL
SELECT 'live' AS side, * FROM (
  SELECT nscheduleid, npersonid, ntype, norder, strrole FROM schedule_person_live
  EXCEPT
  SELECT nscheduleid, npersonid, ntype, norder, strrole FROM schedule_person_new)
