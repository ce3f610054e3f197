"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file cut into independent Zstandard frames of about one
megabyte, each with whole records.  A seek table in a skippable frame at the
end lists the frames' sizes, so any Zstandard tool can read the bundle from
start to end, and a reader that knows a record's frame and its offset there
needs to fetch and decompress that frame only.

Repeated payloads are written once: the record with the smallest page_id is
the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairdiff.llm.text_batches import slices
from pairdiff.sources.staging import new_run_dir, stage

FRAME_BYTES = 1 << 20
#: Shorter payloads are never revisits.
LEAST_REVISIT = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"


def records(pages: DataFrame) -> DataFrame:
    """(page_id, url, digest, bytes, refers_to, payload): what each page's record holds.

    ``refers_to`` is set for revisits, which have no payload of their own.
    Only digests are compared; a page travels at most once.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"), payload.alias("payload")
    )
    first = (
        rows.where(F.col("bytes") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
        .where("pages > 1 AND refers_to IS NOT NULL")
        .drop("pages")
    )
    again = (
        rows.select("page_id", "digest")
        .join(first, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .distinct()
        .withColumnsRenamed({"page_id": "of_page", "digest": "of_digest"})
    )
    return (
        rows.join(again, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("digest") == F.col("of_digest")), "left")
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .drop("of_page", "of_digest")
    )


def record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps only its headers."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id(row['page_id'])}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%')}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        f"X-Payload-Length: {row['bytes']}",
        "Content-Type: application/http; msgtype=response",
    ]
    if row["refers_to"] is not None:
        head.append(f"WARC-Refers-To: <{record_id(row['refers_to'])}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (row["payload"] or b"")
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_bundles(rows: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` as bundles, one for each task, and return the index of all records.

    ``folder`` is on storage that all executors share.  Every attempt of a
    task writes a file of its own name, and the index names only files of
    attempts that succeeded, so a lost executor leaves nothing half-written
    in it.  The index is stored beside the bundles.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path = pafs.FileSystem.from_uri(folder)
        target.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        packer = zstandard.ZstdCompressor(level=3)
        frames: list[tuple[int, int]] = []
        with target.open_output_stream(f"{path}/{name}", compression=None) as out:
            open_frame = bytearray()

            def flush() -> None:
                if open_frame:
                    packed = packer.compress(bytes(open_frame))
                    out.write(packed)
                    frames.append((len(packed), len(open_frame)))
                    open_frame.clear()

            for batch in slices(batches, "payload"):
                index = []
                for row in batch.to_pylist():
                    data = _record(row, date)
                    if len(open_frame) + len(data) > FRAME_BYTES:
                        flush()
                    index.append((record_id(row["page_id"]), row["page_id"], name, len(frames), len(open_frame), len(data)))
                    open_frame += data
                columns = list(zip(*index))
                types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["record_id", "page_id", "bundle", "frame", "offset", "length"],
                )
            flush()
            table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)

    return stage(rows.mapInArrow(run, INDEX), f"{folder}/index")


def _frames(source: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Start, packed size and full size of each frame, from the seek table at the end of a bundle."""
    size = source.size()
    count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    frames, at = [], 0
    for packed, full in struct.iter_unpack("<II", source.read_at(8 * count, size - 9 - 8 * count)):
        frames.append((at, packed, full))
        at += packed
    return frames


def _unpacked(source: pa.NativeFile, start: int, packed: int, full: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(source.read_at(packed, start), max_output_size=full)


def _parse(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record in a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        body = frame[end + 4 : end + 4 + int(headers["Content-Length"])]
        yield headers, body[body.index(b"\r\n\r\n") + 4 :]
        at = end + 8 + len(body)


def read_record(folder: str, bundle: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is read."""
    source_fs, path = pafs.FileSystem.from_uri(folder)
    with source_fs.open_input_file(f"{path}/{bundle}") as source:
        data = _unpacked(source, *_frames(source)[frame])
    return next(_parse(data[offset : offset + length]))


def _page(name: str | None) -> int | None:
    number = name.strip("<>").removeprefix("urn:page:") if name else ""
    return int(number) if number else None


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in the bundles.

    A response's digest is computed from its payload and must equal the one
    in its headers; a revisit's describes the payload that it refers to.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, path = pafs.FileSystem.from_uri(folder)
        for name in (x for b in batches for x in b.column("bundle").to_pylist()):
            with source_fs.open_input_file(f"{path}/{name}") as source:
                for frame in _frames(source):
                    found = []
                    for headers, payload in _parse(_unpacked(source, *frame)):
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{headers['WARC-Record-ID']} in {name} is damaged")
                        found.append(
                            (
                                _page(headers["WARC-Record-ID"]),
                                int(headers["X-Payload-Length"]),
                                digest,
                                headers["WARC-Type"],
                                _page(headers.get("WARC-Refers-To")),
                            )
                        )
                    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.record_batch(
                        [pa.array(c, t) for c, t in zip(zip(*found), types)],
                        names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                    )

    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the bundles."""
    folder = new_run_dir(spark, "warc")
    index = write_bundles(records(spark.read.parquet(f"{data_dir}/pages.parquet")), folder)
    return read_bundles(index, folder)
