"""Durable intermediate and final results on shared storage.

Jobs that feed one result into several outputs, or that must survive the
loss of an executor, write it once as a Parquet table and read it back.
That cuts the lineage (a lost partition is re-read, not recomputed from the
inputs) and gives every consumer one snapshot.  The default folder is the
one the session names in ``spark.checkpoint.dir``; on a cluster it must be
shared storage.

Outputs are write-once: every write goes to a fresh folder, and a small
JSON *marker* file, moved into place only after the data is complete, says
which folder holds the finished result.  A rerun publishes a new folder and
a newer marker; readers follow the newest marker.  Nothing is ever deleted
or overwritten, so an interrupted write can never damage a finished result.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate results, the same in every run.

    It is the one that ``spark.checkpoint.dir`` names, else a folder in the
    session's warehouse, which a cluster's executors share too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    return path.rstrip("/") if path else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without relative parts."""
    p, fs = _hadoop(spark, path)
    return fs.makeQualified(p).toString()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the work folder, unique to this run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str = "v") -> str:
    """A unique, time-ordered folder name."""
    return f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and return the re-read table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a JSON marker file at ``path`` atomically: written aside, then renamed into place.

    If a marker already exists at ``path`` it is left as it is.
    """
    data = json.dumps(payload, sort_keys=True).encode()
    final, fs = _hadoop(spark, path)
    if fs.exists(final):
        return
    tmp, _ = _hadoop(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    if not fs.rename(tmp, final) and not fs.exists(final):
        raise OSError(f"could not move marker into place at {path}")


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The JSON payload of the marker at ``path``, or None when there is none."""
    p, fs = _hadoop(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isFile():
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def publish(spark: SparkSession, df: DataFrame, base: str, fmt: str = "parquet", **extra) -> str:
    """Write ``df`` to a fresh folder under ``base`` and mark it as the current version.

    Returns the folder written.  Earlier versions stay in place, untouched.
    """
    name = fresh_name()
    path = f"{base}/{name}"
    df.write.format(fmt).save(path)
    write_marker(spark, f"{base}/_current-{name}.json", {"path": path, "format": fmt, **extra})
    return path


def latest_marker(spark: SparkSession, base: str, prefix: str) -> dict | None:
    """The payload of the last marker (by name) under ``base`` whose name starts with ``prefix``."""
    p, fs = _hadoop(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith(prefix) and st.getPath().getName().endswith(".json")
    )
    return read_marker(spark, f"{base}/{names[-1]}") if names else None


def current(spark: SparkSession, base: str) -> dict | None:
    """The marker of the newest published version under ``base``, or None."""
    return latest_marker(spark, base, "_current-")


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The newest published version under ``base``."""
    m = current(spark, base)
    if m is None:
        raise FileNotFoundError(f"nothing published under {base}")
    return spark.read.format(m["format"]).load(m["path"])
