-- Chunks of 100000 schedule ids whose count or XOR digest differs between export and live.
WITH hs AS (SELECT CAST(floor(nscheduleid / 100000) AS BIGINT) AS c, md5(concat_ws('#', CAST(nscheduleid AS VARCHAR), CAST(nchannelid AS VARCHAR), CAST(nprogrammeid AS VARCHAR), strdescription, strftime(dtstart, '%Y-%m-%d %H:%M:%S.%f'), strftime(dtend, '%Y-%m-%d %H:%M:%S.%f'), strftime(dtmodified, '%Y-%m-%d %H:%M:%S.%f'), CAST(nprogrammeid IS NULL AS INT) || CAST(strdescription IS NULL AS INT) || CAST(dtstart IS NULL AS INT) || CAST(dtend IS NULL AS INT))) AS h FROM schedule_new),
ht AS (SELECT CAST(floor(nscheduleid / 100000) AS BIGINT) AS c, md5(concat_ws('#', CAST(nscheduleid AS VARCHAR), CAST(nchannelid AS VARCHAR), CAST(nprogrammeid AS VARCHAR), strdescription, strftime(dtstart, '%Y-%m-%d %H:%M:%S.%f'), strftime(dtend, '%Y-%m-%d %H:%M:%S.%f'), strftime(dtmodified, '%Y-%m-%d %H:%M:%S.%f'), CAST(nprogrammeid IS NULL AS INT) || CAST(strdescription IS NULL AS INT) || CAST(dtstart IS NULL AS INT) || CAST(dtend IS NULL AS INT))) AS h FROM schedule_live),
a AS (SELECT c, count(*) AS cnt,
  lpad(lower(hex(bit_xor(('0x' || substr(h, 1, 8))::BIGINT))), 8, '0') || lpad(lower(hex(bit_xor(('0x' || substr(h, 9, 8))::BIGINT))), 8, '0') ||
  lpad(lower(hex(bit_xor(('0x' || substr(h, 17, 8))::BIGINT))), 8, '0') || lpad(lower(hex(bit_xor(('0x' || substr(h, 25, 8))::BIGINT))), 8, '0') AS crc
  FROM hs GROUP BY c),
b AS (SELECT c, count(*) AS cnt,
  lpad(lower(hex(bit_xor(('0x' || substr(h, 1, 8))::BIGINT))), 8, '0') || lpad(lower(hex(bit_xor(('0x' || substr(h, 9, 8))::BIGINT))), 8, '0') ||
  lpad(lower(hex(bit_xor(('0x' || substr(h, 17, 8))::BIGINT))), 8, '0') || lpad(lower(hex(bit_xor(('0x' || substr(h, 25, 8))::BIGINT))), 8, '0') AS crc
  FROM ht GROUP BY c)
SELECT coalesce(a.c, b.c) AS chunk_num, coalesce(a.cnt, 0) AS src_cnt, coalesce(b.cnt, 0) AS tgt_cnt, a.crc AS src_crc, b.crc AS tgt_crc
FROM a FULL OUTER JOIN b ON a.c = b.c
WHERE a.cnt IS DISTINCT FROM b.cnt OR a.crc IS DISTINCT FROM b.crc
