"""Checksum jobs over the broadcast-guide database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.functions.hashing import row_fingerprint
from pairdiff.functions.literals import quote_ident
from pairdiff.jobs import catalog as C
from pairdiff.operators import checksums as K
from pairdiff.operators.difference_sketch import row_changes
from pairdiff.operators.stored_signatures import refresh_signatures
from pairdiff.plans.database import union_all


SCHEDULE_SUM_COLUMNS = ("nscheduleid", "strdescription", "dtstart", "dtend")
# Rows per chunk of the chunked XOR comparison of schedule.
SCHEDULE_CHUNK = 100_000


def channel_checksum_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.CHANNEL)
    return K.checksum_sum(df, ["nid", "strname"], "sha1", K.SUM_SEPARATOR)


def schedule_checksum_sum_nullsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.SCHEDULE)
    return K.checksum_sum(df, SCHEDULE_SUM_COLUMNS, "md5", K.SUM_SEPARATOR, K.SUM_NULL_MARKER)


def refresh_schedule_signatures(spark: SparkSession, table_path: str, store: str) -> DataFrame:
    """Signature of each channel's slots, from a stored table of which only changed files are read."""
    return refresh_signatures(spark, table_path, store, ["nchannelid"], SCHEDULE_SUM_COLUMNS, K.SUM_NULL_MARKER)


def person_checksum_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.PERSON)
    return K.checksum_buckets(df, "nid", ["nid", "strname"], "md5", K.BUCKET_SEPARATOR, pad=12, prefix_len=7)


def channel_checksum_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.CHANNEL)
    return K.checksum_xor(df, df.columns, C.CHANNEL_NULLABLE, K.XOR_SEPARATOR, chunk_num=0)


def channel_row_fingerprint_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.CHANNEL)
    fp = row_fingerprint(df, df.columns, "md5", K.XOR_SEPARATOR, bitmap_cols=C.CHANNEL_NULLABLE)
    return df.select("nid", fp.alias("fingerprint"))


def person_checksum_bucket_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    sb = K.checksum_buckets(s, "nid", ["nid", "strname"], "md5", K.BUCKET_SEPARATOR, pad=12, prefix_len=7)
    tb = K.checksum_buckets(t, "nid", ["nid", "strname"], "md5", K.BUCKET_SEPARATOR, pad=12, prefix_len=7)
    cmp = K.compare_signatures(sb, tb, ["bucket"], ["cnt", *K.SUM_NAMES, "sig"])
    return cmp.select(
        "bucket",
        F.coalesce(F.col("src_cnt"), F.lit(0)).alias("src_cnt"),
        F.coalesce(F.col("tgt_cnt"), F.lit(0)).alias("tgt_cnt"),
        "src_sig",
        "tgt_sig",
    )


def schedule_xor_chunk_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    chunk = F.expr(f"(nscheduleid - pmod(nscheduleid, {SCHEDULE_CHUNK})) div {SCHEDULE_CHUNK}")
    sx = K.checksum_xor(s, s.columns, C.SCHEDULE_NULLABLE, K.XOR_SEPARATOR, chunk=chunk)
    tx = K.checksum_xor(t, t.columns, C.SCHEDULE_NULLABLE, K.XOR_SEPARATOR, chunk=chunk)
    cmp = K.compare_signatures(sx, tx, ["chunk_num"], ["cnt", "crc"])
    return cmp.select(
        "chunk_num",
        F.coalesce(F.col("src_cnt"), F.lit(0)).alias("src_cnt"),
        F.coalesce(F.col("tgt_cnt"), F.lit(0)).alias("tgt_cnt"),
        "src_crc",
        "tgt_crc",
    )


def person_checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return K.drilldown(s, t, "nid", levels=(7, 10))


def person_bucket_scoped_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return K.bucket_scoped_changes(s, t, "nid", prefix_len=7)


def database_checksum_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table signatures of every entity's two copies side by side.

    Per entity both copies are scanned into one aggregate grouped by side,
    and the two signature rows are folded into one; no table is joined.
    """
    rows = []
    for e in C.ENTITIES:
        s, t = C.pair(spark, data_dir, e)
        both = K.table_signature(s).withColumn("_side", F.lit("s")).unionByName(
            K.table_signature(t).withColumn("_side", F.lit("t"))
        )
        fields = ["cnt", *K.SUM_NAMES]
        folded = both.agg(
            *[F.max(F.when(F.col("_side") == "s", F.col(f))).alias(f"src_{f}") for f in fields],
            *[F.max(F.when(F.col("_side") == "t", F.col(f))).alias(f"tgt_{f}") for f in fields],
        )
        rows.append(folded.select(F.lit(e.name).alias("table_name"), "*"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    same = F.col("src_cnt") == F.col("tgt_cnt")
    for n in K.SUM_NAMES:
        same = same & (F.col(f"src_{n}") == F.col(f"tgt_{n}"))
    return out.withColumn("same", same)


def _mysql_digest(function: str, sep: str, columns: Sequence[str], null_text: str | None = None, flags: Sequence[str] = ()) -> str:
    """MySQL text of a row's hash, the same string as :func:`row_hash` makes."""
    parts = [quote_ident(c) for c in columns]
    if null_text is not None:
        parts = [f"COALESCE(CAST({c} AS CHAR), '{null_text}')" for c in parts]
    if flags:
        parts.append("CONCAT(" + ", ".join(f"{quote_ident(c)} IS NULL" for c in flags) + ")")
    return f"{function}(CONCAT_WS('{sep}', {', '.join(parts)}))"


def _mysql_slices(form: str) -> str:
    """The four slices of the hash ``h``, each put into ``form``, as one string."""
    return "CONCAT(" + ", ".join(form.format(f"CONV(SUBSTRING(h, {1 + 8 * k}, 8), 16, 10)") for k in range(4)) + ")"


# Sums of DECIMAL are exact at any row count, unlike sums of CONV's strings.
_MYSQL_SUMS = _mysql_slices("COALESCE(SUM(CAST({} AS DECIMAL(20,0))), 0)")
_MYSQL_XOR = _mysql_slices("LPAD(LOWER(HEX(BIT_XOR(CAST({} AS UNSIGNED)))), 8, '0')")
_MYSQL_RANGE = (
    "COALESCE(LEFT(CONCAT(IF(`nid` < 0, '-', '+'), LPAD(TRIM(LEADING '-' FROM `nid`), "
    "GREATEST(12, LENGTH(TRIM(LEADING '-' FROM `nid`))), '0')), 7), 'null')"
)


def mysql_digest_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures of exported tables, each beside a MySQL query that gives the same digits on a server.

    ``channel_sum``, ``schedule_sum`` and ``channel_xor`` describe whole
    tables; ``person_ranges`` has a row for each range of ids, all with the
    query that lists every range.  Both sides add exact decimals or XOR, so
    neither row count nor row order changes a digit.
    """
    channel = C.source(spark, data_dir, C.CHANNEL).columns

    def query(table: str, digest: str, total: str) -> str:
        return f"SELECT COUNT(*) AS cnt, {total} AS sig FROM (SELECT {digest} AS h FROM `{table}`) AS hashed"

    ranges = (
        f"SELECT bucket, COUNT(*) AS cnt, {_MYSQL_SUMS} AS sig FROM (SELECT {_MYSQL_RANGE} AS bucket, "
        f"{_mysql_digest('MD5', K.BUCKET_SEPARATOR, ['nid', 'strname'])} AS h FROM `person`) AS hashed GROUP BY bucket"
    )
    rows = [
        (
            "channel_sum",
            channel_checksum_sum(spark, data_dir),
            query("channel", _mysql_digest("SHA1", K.SUM_SEPARATOR, ["nid", "strname"]), _MYSQL_SUMS),
        ),
        (
            "schedule_sum",
            schedule_checksum_sum_nullsafe(spark, data_dir),
            query("schedule", _mysql_digest("MD5", K.SUM_SEPARATOR, SCHEDULE_SUM_COLUMNS, K.SUM_NULL_MARKER), _MYSQL_SUMS),
        ),
        (
            "channel_xor",
            channel_checksum_xor(spark, data_dir).withColumnRenamed("crc", "sig"),
            query("channel", _mysql_digest("MD5", K.XOR_SEPARATOR, channel, flags=C.CHANNEL_NULLABLE), _MYSQL_XOR),
        ),
        ("person_ranges", person_checksum_buckets(spark, data_dir), ranges),
    ]
    return union_all(
        [
            df.select(
                F.lit(name).alias("signature"),
                (F.col("bucket") if "bucket" in df.columns else F.lit(None).cast("string")).alias("bucket"),
                "cnt",
                "sig",
                F.lit(text).alias("mysql_query"),
            )
            for name, df, text in rows
        ]
    )


def credit_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits that only one copy has, found by exchanging a sketch as large as the number of changes."""
    return row_changes(*C.pair(spark, data_dir, C.SCHEDULE_PERSON), names=("new", "live"))
