-- Distinct export schedule rows modified after the export time, with whole seconds late.
SELECT nscheduleid, nchannelid, dtmodified,
  CAST(floor(epoch_us(dtmodified - TIMESTAMP '2026-12-20 02:00:00') / 1000000) AS BIGINT) AS seconds_late
FROM (SELECT DISTINCT * FROM schedule_new WHERE dtmodified > TIMESTAMP '2026-12-20 02:00:00')
