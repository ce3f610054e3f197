-- MD5 of the hyphen-joined credit key, nulls skipped.
SELECT md5(concat_ws('-', CAST(nscheduleid AS VARCHAR), CAST(npersonid AS VARCHAR), CAST(ntype AS VARCHAR))) AS key_hash, *
FROM schedule_person_new
