-- Row count and XOR of the MD5s of channel_new rows (all columns plus a null bitmap, joined by #).
WITH h AS (SELECT md5(concat_ws('#', CAST(ncategoryid AS VARCHAR), CAST(nid AS VARCHAR), strdescription, stremail, strimagepath, strname, strpostaladdress, strtelephone, strwebsiteurl, CAST(norderingno AS VARCHAR), CASE WHEN bincludeinlibrarysearch THEN '1' WHEN NOT bincludeinlibrarysearch THEN '0' END, strshortname, CAST(ncountryid AS VARCHAR), strcountryname, strshortcountryname, strwatchliveurl, CAST(ncategoryid IS NULL AS INT) || CAST(strdescription IS NULL AS INT) || CAST(stremail IS NULL AS INT) || CAST(strimagepath IS NULL AS INT) || CAST(strpostaladdress IS NULL AS INT) || CAST(strtelephone IS NULL AS INT) || CAST(strwebsiteurl IS NULL AS INT) || CAST(norderingno IS NULL AS INT) || CAST(ncountryid IS NULL AS INT) || CAST(strcountryname IS NULL AS INT) || CAST(strshortcountryname IS NULL AS INT) || CAST(strwatchliveurl IS NULL AS INT))) AS h FROM channel_new)
SELECT 0 AS chunk_num, count(*) AS cnt,
  lpad(lower(hex(coalesce(bit_xor(('0x' || substr(h, 1, 8))::BIGINT), 0))), 8, '0') ||
  lpad(lower(hex(coalesce(bit_xor(('0x' || substr(h, 9, 8))::BIGINT), 0))), 8, '0') ||
  lpad(lower(hex(coalesce(bit_xor(('0x' || substr(h, 17, 8))::BIGINT), 0))), 8, '0') ||
  lpad(lower(hex(coalesce(bit_xor(('0x' || substr(h, 25, 8))::BIGINT), 0))), 8, '0') AS crc
FROM h
