"""The database sync script: every table's statements, in replay order, in one transaction.

Layout of a script::

    SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;
    USE `<target database>`;
    BEGIN;
    <per table, in the given order: DELETEs, then UPDATEs, then INSERTs>
    COMMIT;
    SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;

The frame is written even when nothing differs.  Each row of the result is
one statement with ``seq``, its position in replay order from 1.

How it runs at scale:

* Tables are diffed one after another, each as one distributed job, and
  each table's statements are written as a *part* under the output folder
  with a completion marker.  A run that is stopped and started again with
  the same arguments skips tables whose marker matches their inputs and
  redoes the others whole in a fresh attempt folder; partial output of an
  interrupted attempt has no marker and is never read.
* Inside a part, each partition is sorted locally by (section, key); a
  statement's position is its section's offset, plus its partition's
  offset within the section, plus its index inside the partition.  Only
  one count per (section, partition) reaches the driver; there is no
  global sort, no window over the whole table and nothing is collected.
* The script text is written with ``orderBy(seq)`` under
  ``<out_dir>/script-<digest>``: part files named in order hold the
  statements in order.  They must be replayed in one
  session for the transaction to hold.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.literals import quote_ident
from pairdiff.operators import diff as D
from pairdiff.operators.statements import DEFAULT_BATCH, change_statements
from pairdiff.sources.staging import _hadoop, fresh_name, publish, read_marker, write_marker


# Bump when the statement format changes, so resumed runs redo old parts.
SCRIPT_FORMAT = 1

SCRIPT_COLUMNS = ("seq", "section", "table_name", "statement")


def frame_head(target_database: str) -> list[str]:
    return [
        "SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;",
        f"USE {quote_ident(target_database)};",
        "BEGIN;",
    ]


FRAME_TAIL = ["COMMIT;", "SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;"]


@dataclass(frozen=True)
class TablePair:
    """One table to bring in line: its name in the target database, both copies and its key."""

    name: str
    source: DataFrame
    target: DataFrame
    keys: tuple[str, ...]
    unique: tuple[str, ...] = field(default=())


def input_fingerprint(spark: SparkSession, *frames: DataFrame) -> str:
    """A digest of the files behind ``frames``: paths, sizes and modification times.

    Statuses are read with one listing per folder, not one call per file.
    Inputs that are not backed by files are fingerprinted by their content
    signature instead (one scan).
    """
    files = sorted({f for df in frames for f in df.inputFiles()})
    if any(not df.inputFiles() for df in frames):
        # Not file-backed (JDBC, in-memory): fall back to the content signature.
        from pairdiff.operators.checksums import table_signature

        sigs = [tuple(table_signature(df).first()) for df in frames]
        return hashlib.sha256(repr((sigs, files, SCRIPT_FORMAT)).encode()).hexdigest()
    by_dir: dict[str, list[str]] = {}
    for f in files:
        by_dir.setdefault(f.rsplit("/", 1)[0], []).append(f)
    items = []
    for d, members in sorted(by_dir.items()):
        p, fs = _hadoop(spark, d)
        stats = {}
        for st in fs.listStatus(p):
            stats[st.getPath().toString()] = (st.getLen(), st.getModificationTime())
        for f in members:
            ln, mt = stats.get(f, (None, None))
            if ln is None:
                fp, ffs = _hadoop(spark, f)
                st = ffs.getFileStatus(fp)
                ln, mt = st.getLen(), st.getModificationTime()
            items.append(f"{f}|{ln}|{mt}")
    items.append(f"format={SCRIPT_FORMAT}")
    return hashlib.sha256("\n".join(items).encode()).hexdigest()


def positions(df: DataFrame, group_col: str, order_cols: Sequence[str], path: str) -> tuple[DataFrame, list, int]:
    """Write ``df`` with a stable replay position per row; return it, the offsets and the row count.

    Replay order is ``group_col`` first (the section), then partition, then
    ``order_cols`` inside a partition.  Each partition is sorted locally -
    no global sort, no shuffle - and every row gets its index in the
    partition from ``monotonically_increasing_id``; the rows are written
    once with that index so it cannot shift if a task is re-run.  One count
    per (section, partition) pair reaches the driver and gives the offsets
    ``(section, partition, shift)``: ``position = _pos + shift``.
    """
    spark = df.sparkSession
    tagged = df.sortWithinPartitions(group_col, *order_cols).withColumn("_pos", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    staged = spark.read.schema(tagged.schema).parquet(path)
    pid = F.shiftright(F.col("_pos"), 33)
    counts = (
        staged.groupBy(F.col(group_col).alias("g"), pid.alias("p"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
        .collect()
    )
    offsets, acc = [], 1
    for r in sorted(counts, key=lambda r: (r["g"], r["p"])):
        offsets.append([int(r["g"]), int(r["p"]), acc - int(r["first"])])
        acc += int(r["n"])
    return staged, offsets, acc - 1


def with_positions(staged: DataFrame, group_col: str, offsets: list, base: int = 0) -> DataFrame:
    """Add ``local_seq`` (1-based replay position plus ``base``) from the recorded offsets.

    The offsets table has one row per (section, partition), so broadcasting
    it is bounded by the partition count, not by the data.
    """
    spark = staged.sparkSession
    off = spark.createDataFrame([tuple(o) for o in offsets], f"{group_col} int, _p long, _shift long")
    j = staged.withColumn("_p", F.shiftright(F.col("_pos"), 33)).join(F.broadcast(off), [group_col, "_p"])
    return j.withColumn("local_seq", F.col("_pos") + F.col("_shift") + F.lit(base)).drop("_p", "_pos", "_shift")


def _part_dir(out_dir: str, idx: int, name: str) -> str:
    return f"{out_dir}/parts/{idx:04d}-{name}"


def write_table_part(
    pair: TablePair, out_dir: str, idx: int, batch_size: int, fingerprint: str
) -> dict:
    """Diff one table and write its positioned statements to a fresh attempt folder.

    The completion marker, written last, names the attempt folder; an
    attempt interrupted before its marker is simply never read again.
    """
    spark = pair.source.sparkSession
    stmts = change_statements(pair.source, pair.target, pair.name, pair.keys, pair.unique, batch_size)
    part = _part_dir(out_dir, idx, pair.name)
    marker = {**write_positioned(stmts, pair.name, part), "fingerprint": fingerprint}
    write_marker(spark, _done_marker(part, fingerprint), marker)
    return marker


def write_positioned(stmts: DataFrame, table: str, part: str) -> dict:
    """Write a table's statements (section_idx, ord, section, rows, statement) and say how to put them in order."""
    stmts = stmts.select("section_idx", "ord", "section", F.lit(table).alias("table_name"), "rows", "statement")
    attempt = f"{part}/{fresh_name('attempt')}"
    staged, offsets, n = positions(stmts, "section_idx", ["ord"], attempt)
    return {"table": table, "count": n, "offsets": offsets, "path": attempt, "schema": staged.schema.json()}


def _done_marker(part: str, fingerprint: str) -> str:
    return f"{part}/_done-{hashlib.sha256(fingerprint.encode()).hexdigest()[:24]}.json"


def report_key_violations(pairs: Sequence[TablePair], out_dir: str) -> DataFrame:
    """Write, per table and side, the keys that repeat with different rows or have a null part."""
    frames = []
    for p in pairs:
        for side, df in (("source", p.source), ("target", p.target)):
            kv = D.key_violations(df, p.keys)
            frames.append(
                kv.select(
                    F.lit(p.name).alias("table_name"),
                    F.lit(side).alias("side"),
                    F.to_json(F.struct(*p.keys)).alias("key"),
                    "row_count",
                    "distinct_rows",
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    path = publish(out.sparkSession, out, f"{out_dir}/key_violations")
    return out.sparkSession.read.parquet(path)


def sync_script(
    spark: SparkSession,
    pairs: Sequence[TablePair],
    target_database: str,
    out_dir: str,
    batch_size: int = DEFAULT_BATCH,
    skip: Sequence[str] = (),
    write_text: bool = True,
    parallelism: int | None = None,
) -> DataFrame:
    """Build (or finish) the sync script for ``pairs`` under ``out_dir`` and return it.

    Steps: check every source table's columns against the target (fails
    naming the first missing column or differing type) before any job
    starts; write a report of key violations (``<out_dir>/key_violations``),
    again whenever the inputs have changed; then write each table's part unless
    a valid completion marker says it is done.  Tables named in ``skip`` are known to be in sync
    and contribute no statements.  Up to ``parallelism`` tables (default:
    all) are diffed at once as concurrent Spark jobs; each table's part and
    marker are independent, so the order they finish in does not matter.  Finally the script text is written under
    ``<out_dir>/script`` as ordered text files.
    """
    for p in pairs:
        D.align(p.source, p.target, p.keys)

    prints = [input_fingerprint(spark, p.source, p.target) + f"|batch={batch_size}" for p in pairs]
    reported = f"{out_dir}/key_violations/_done-{hashlib.sha256('|'.join(prints).encode()).hexdigest()[:24]}.json"
    if read_marker(spark, reported) is None:
        report_key_violations(pairs, out_dir)
        write_marker(spark, reported, {"tables": [p.name for p in pairs]})

    def build(idx: int, p: TablePair) -> tuple[int, TablePair, dict | None]:
        if p.name in skip:
            return idx, p, None
        marker = read_marker(spark, _done_marker(_part_dir(out_dir, idx, p.name), prints[idx]))
        if marker is None:
            marker = write_table_part(p, out_dir, idx, batch_size, prints[idx])
        return idx, p, marker

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism or len(pairs), len(pairs)))) as pool:
        parts = list(pool.map(lambda ip: build(*ip), enumerate(pairs)))

    script = assemble_script(spark, parts, target_database)
    if write_text:
        whole = "|".join(f"{p.name}:{m['fingerprint'] if m else 'skipped'}" for _, p, m in parts)
        whole = hashlib.sha256(f"{whole}|{target_database}".encode()).hexdigest()[:24]
        text_dir = f"{out_dir}/script-{whole}"
        if read_marker(spark, f"{text_dir}.done.json") is None:
            write_text_files(script, text_dir)
    return script


def write_text_files(script: DataFrame, text_dir: str) -> str:
    """Write the script's statements in replay order to a new folder in ``text_dir``, then mark it as done."""
    attempt = f"{text_dir}/{fresh_name('attempt')}"
    script.orderBy("seq").select("statement").write.text(attempt)
    write_marker(script.sparkSession, f"{text_dir}.done.json", {"path": attempt})
    return attempt


def assemble_script(
    spark: SparkSession, parts: Sequence[tuple[int, TablePair, dict | None]], target_database: str
) -> DataFrame:
    """Union the frame and the table parts, shifting each part's positions by the statements before it."""
    head = frame_head(target_database)
    schema = T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("section", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("statement", T.StringType()),
        ]
    )
    offset = len(head)
    frames = []
    for idx, p, marker in parts:
        if not marker or marker["count"] == 0:
            continue
        reader = spark.read
        if "schema" in marker:
            reader = reader.schema(T.StructType.fromJson(json.loads(marker["schema"])))
        staged = reader.parquet(marker["path"])
        numbered = with_positions(staged, "section_idx", marker["offsets"], offset)
        frames.append(
            numbered.select(F.col("local_seq").cast("long").alias("seq"), "section", "table_name", "statement")
        )
        offset += int(marker["count"])
    frame_rows = [(i + 1, "frame", None, s) for i, s in enumerate(head)]
    frame_rows += [(offset + i + 1, "frame", None, s) for i, s in enumerate(FRAME_TAIL)]
    out = spark.createDataFrame(frame_rows, schema)
    for f in frames:
        out = out.unionByName(f)
    return out


def statement_counts(pairs: Sequence[TablePair], batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Per table and section: rows the statements cover and the number of statements (zeros included)."""
    spark = pairs[0].source.sparkSession
    frames = []
    for p in pairs:
        st = change_statements(p.source, p.target, p.name, p.keys, p.unique, batch_size)
        frames.append(
            st.groupBy("section").agg(
                F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("statements")
            ).withColumn("table_name", F.lit(p.name))
        )
    got = frames[0]
    for f in frames[1:]:
        got = got.unionByName(f)
    skeleton = spark.createDataFrame(
        [(p.name, s, i, j) for i, p in enumerate(pairs) for j, s in enumerate(("delete", "update", "insert"))],
        "table_name string, section string, _t int, _s int",
    )
    out = skeleton.join(got, ["table_name", "section"], "left")
    return out.select(
        "table_name",
        "section",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("statements"), F.lit(0)).cast("long").alias("statements"),
    )


def script_size(pairs: Sequence[TablePair], target_database: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Statements and bytes of the sync script per table and section, frame included.

    ``bytes`` counts the UTF-8 bytes of the script text, one newline per
    statement, so the total equals the size of the written script.
    """
    spark = pairs[0].source.sparkSession
    frames = []
    for p in pairs:
        st = change_statements(p.source, p.target, p.name, p.keys, p.unique, batch_size)
        frames.append(st.select(F.lit(p.name).alias("table_name"), "section", "statement"))
    frame_rows = [(None, "frame", s) for s in frame_head(target_database) + FRAME_TAIL]
    out = spark.createDataFrame(frame_rows, "table_name string, section string, statement string")
    for f in frames:
        out = out.unionByName(f)
    return out.groupBy("table_name", "section").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum(F.octet_length("statement") + 1).cast("bigint").alias("bytes"),
    )
