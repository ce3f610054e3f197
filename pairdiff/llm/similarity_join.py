"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The shingles of all documents are cut by hash into fragments of one global
order.  Each fragment is counted on its own: how many different sets hold a
shingle.  A shingle that no other set holds can't add to any overlap, so only
shared ones go back to their documents, and a document whose shared shingles
are fewer than the threshold of its set has no partner at all.  Shingles that
many sets hold, such as those of a licence, are known beforehand; their entries
are dealt over all tasks by set, so that no task grows with such a shingle.

The rest is ordered from rare to common.  Two sets that reach the threshold
share a shingle near the start of that order.  Every set that holds such a
shingle is first compared with the list's most typical set, which joins large
groups of near copies in as many comparisons as they have members.  Pairs that
could still link different components are then compared too, so no component
is split.  For the overlap of a pair the order is cut into stretches, which
are counted separately and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pairdiff.llm.components import components
from pairdiff.llm.text_batches import shingle_set, slices
from pairdiff.sources.staging import new_run_dir, stage

FRAGMENT_BYTES = 1 << 24
#: A shingle is common in a slice of the input if more than one in so many of its sets hold it.
COMMON_ONE_IN = 100
#: The most frequent shingles that are dealt over all tasks; those beyond are counted in their fragment.
MOST_COMMON = 100_000
#: The global order is cut where shingles are held by more sets than this.
STRETCH_ENDS = (2, 8, 64)
COMMON = pa.list_(pa.struct([("hash", pa.int64()), ("sets", pa.int64())]))
SHARED = pa.list_(pa.struct([("sets", pa.int32()), ("hash", pa.int64())]))


def _lower_bytes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def _set_id(hashes: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def _common_here(sets: list[np.ndarray]) -> list[dict[str, int]]:
    """The shingles that many of the different sets hold, with their number."""
    different = list({_set_id(x): x for x in sets if len(x)}.values())
    if len(different) < 2:
        return []
    hashes, held = np.unique(np.concatenate(different), return_counts=True)
    many = held > max(1, len(different) // COMMON_ONE_IN)
    return [{"hash": h, "sets": n} for h, n in zip(hashes[many].tolist(), held[many].tolist())]


def shingle_signatures(docs: DataFrame, size: int = 5) -> DataFrame:
    """(doc_id, text_id, n_shingles, set_id, common): the size and 64-bit digest of each document's shingle set.

    Documents with equal sets have equal digests; without words it is null.
    ``text_id`` tells rows apart that share a doc_id.  ``common`` stands on one
    row of each slice of the input: the shingles that many of its sets hold.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set((x or b"").lower(), size) for x in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("text_id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([_set_id(x) if len(x) else None for x in sets], pa.int64()),
                    pa.array([_common_here(sets)] + [None] * (len(sets) - 1), COMMON),
                ],
                names=["doc_id", "text_id", "n_shingles", "set_id", "common"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(
        run, "doc_id bigint, text_id bigint, n_shingles bigint, set_id bigint, common array<struct<hash:bigint,sets:bigint>>"
    )


def common_shingles(signatures: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of all documents, sorted, and how many sets hold each.

    At most ``MOST_COMMON`` reach the driver.  A set that stands in several
    slices counts in each; the numbers only say which shingles are more common.
    """
    found = (
        signatures.select(F.inline("common"))
        .groupBy("hash")
        .agg(F.sum("sets").alias("sets"))
        .orderBy(F.desc("sets"), "hash")
        .limit(MOST_COMMON)
        .toArrow()
        .sort_by("hash")
    )
    return found["hash"].to_numpy(), np.minimum(found["sets"].to_numpy(), np.iinfo(np.int32).max)


def _places(hashes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is among the sorted common ones, and its place there."""
    if not len(common):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), int)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return common[at] == hashes, at


def _runs(values: np.ndarray) -> np.ndarray:
    """Start of every run of equal values, and the end of the last one."""
    return np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]]) if len(values) else np.zeros(1, int)


def _fragments(docs: DataFrame, fragments: int, size: int, common: np.ndarray) -> DataFrame:
    """One row per input slice and fragment: the slice's distinct sets and their shingles there.

    Common shingles are in fragments of their own, numbered after the others and chosen by set.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = (shingle_set((x or b"").lower(), size) for x in batch.column("text").to_pylist())
            by_id = {_set_id(x): x for x in sets if len(x)}
            if not by_id:
                continue
            hashes = np.concatenate(list(by_id.values()))
            owner = np.repeat(np.arange(len(by_id)), [len(x) for x in by_id.values()])
            ids = np.fromiter(by_id, dtype=np.int64, count=len(by_id))
            fragment = np.where(_places(hashes, common)[0], fragments + ids[owner] % fragments, hashes % fragments)
            order = np.argsort(fragment, kind="stable")
            hashes, owner, fragment = hashes[order], owner[order], fragment[order]
            segments = _runs(fragment * len(by_id) + owner)
            rows = _runs(fragment)
            bounds = np.searchsorted(segments, rows).astype(np.int32)
            yield pa.record_batch(
                [
                    pa.array(fragment[rows[:-1]]),
                    pa.ListArray.from_arrays(bounds, pa.array(ids[owner[segments[:-1]]])),
                    pa.ListArray.from_arrays(bounds, pa.array(np.diff(segments).astype(np.int32))),
                    pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(hashes)),
                ],
                names=["fragment", "set_ids", "counts", "hashes"],
            )

    return _lower_bytes(docs).mapInArrow(
        run, "fragment bigint, set_ids array<bigint>, counts array<int>, hashes array<bigint>"
    )


def _shared_in_fragment(table: pa.Table, common: np.ndarray, held: np.ndarray) -> pa.Table:
    """The shingles of one fragment that several sets hold, given back to each of these sets.

    ``held`` tells how many sets hold each of the ``common`` shingles; the others are counted here.
    """
    flat = {k: table[k].combine_chunks().flatten().to_numpy() for k in ("set_ids", "counts", "hashes")}
    first = np.zeros(len(flat["set_ids"]), dtype=bool)
    first[np.unique(flat["set_ids"], return_index=True)[1]] = True
    owner = np.repeat(np.arange(len(first)), flat["counts"])
    keep = first[owner]
    hashes, owner = flat["hashes"][keep], owner[keep]
    known, at = _places(hashes, common)
    if known.any():
        # A fragment of common shingles holds no others.
        sets = held[at]
    else:
        _, inverse, sets = np.unique(hashes, return_inverse=True, return_counts=True)
        sets = sets[inverse]
    hashes, owner, sets = hashes[sets > 1], owner[sets > 1], sets[sets > 1]
    rows = _runs(owner)
    shared = pa.StructArray.from_arrays(
        [pa.array(sets.astype(np.int32)), pa.array(hashes)], fields=list(SHARED.value_type)
    )
    return pa.table(
        {
            "set_id": pa.array(flat["set_ids"][owner[rows[:-1]]], pa.int64()),
            "shared": pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), shared),
        }
    )


def _candidates(
    docs: DataFrame, sizes: DataFrame, percent: int, size: int, common: np.ndarray, held: np.ndarray
) -> DataFrame:
    """(set_id, n, hashes, ends): sets with enough shared shingles to have a partner, rare shingles first.

    ``ends`` tells where each stretch of the global order ends in ``hashes``.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // FRAGMENT_BYTES)
    shared = (
        _fragments(docs, fragments, size, common)
        .groupBy("fragment")
        .applyInArrow(lambda table: _shared_in_fragment(table, common, held), "set_id bigint, shared array<struct<sets:int,hash:bigint>>")
    )
    ends = [F.size(F.filter("shared", lambda s: s["sets"] <= end)) for end in STRETCH_ENDS]
    return (
        shared.groupBy("set_id")
        .agg(F.flatten(F.collect_list("shared")).alias("shared"))
        .join(sizes, "set_id")
        .where(F.size("shared") * 100 >= F.col("n") * percent)
        .select("set_id", "n", F.sort_array("shared")["hash"].alias("hashes"), F.array(*ends, F.size("shared")).alias("ends"))
    )


def _may_link(n: Column, at: Column, m: Column, other_at: Column, percent: int) -> Column:
    """Whether sets of n and m shingles, equal first at these places of the order, can reach the threshold."""
    return F.least(n - at, m - other_at) * (100 + percent) >= (n + m) * percent


def _links(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold; overlaps are counted per stretch of the order, then summed."""
    left = parts.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), "part", F.col("hashes").alias("of_a"))
    right = parts.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), "part", F.col("hashes").alias("of_b"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "part"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("both"))
        .where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent)
        .select("a", "b")
    )


def _typical_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each set paired with the most typical set of every list that it is on."""
    typical = (
        postings.groupBy("hash")
        .agg(F.min(F.struct("at", "set_id", "n")).alias("t"), F.count("*").alias("sets"))
        .where("sets > 1")
    )
    return (
        postings.join(typical, "hash")
        .where(F.col("set_id") != F.col("t.set_id"))
        .where(_may_link(F.col("n"), F.col("at"), F.col("t.n"), F.col("t.at"), percent))
        .select(F.greatest("set_id", "t.set_id").alias("a"), F.least("set_id", "t.set_id").alias("b"))
        .distinct()
    )


def _open_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that could still reach the threshold.

    A list's rows are kept only where some other component has a set of a
    fitting size and place, so a list that one component fills gives none.
    """
    mixed = postings.groupBy("hash").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo != hi")
    rows = postings.join(mixed.select("hash"), "hash")
    best = rows.groupBy("hash", "n", "comp").agg(F.min("at").alias("at"))
    first = best.groupBy("hash", "n").agg(F.min(F.struct("at", "comp")).alias("first"))
    second = (
        best.join(first, ["hash", "n"]).where("comp != first.comp").groupBy("hash", "n").agg(F.min("at").alias("second"))
    )
    partners = (
        first.join(second, ["hash", "n"], "left")
        .groupBy("hash")
        .agg(F.collect_list(F.struct("n", "first", "second")).alias("partners"))
    )

    def fits(p: Column) -> Column:
        at = F.when(p["first"]["comp"] != F.col("comp"), p["first"]["at"]).otherwise(p["second"])
        return F.coalesce(_may_link(F.col("n"), F.col("at"), p["n"], at, percent), F.lit(False))

    rows = rows.join(partners, "hash").where(F.exists("partners", fits)).drop("partners")
    x, y = rows.alias("x"), rows.alias("y")
    return (
        x.join(y, F.col("x.hash") == F.col("y.hash"))
        .where("x.set_id > y.set_id AND x.comp != y.comp")
        .where(_may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .distinct()
    )


def _text_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The rows of ``near_duplicate_groups``, with the xxhash64 of each text as ``text_id``."""
    spark = docs.sparkSession
    base = new_run_dir(spark, "similarity-join")
    signatures = stage(shingle_signatures(docs, size), f"{base}/signatures")
    sets = (
        signatures.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.max("n_shingles").alias("n"), F.min("doc_id").alias("first_doc"))
    )
    common, held = common_shingles(signatures)
    candidates = _candidates(docs, sets.select("set_id", "n"), percent, size, common, held)
    candidates = stage(candidates, f"{base}/candidates")
    needed = F.expr(f"(n * {percent} + 99) div 100").cast("int")
    postings = candidates.select(
        "set_id", "n", F.posexplode(F.slice("hashes", F.lit(1), F.size("hashes") - needed + 1)).alias("i", "hash"),
        (F.col("n") - F.size("hashes")).alias("alone"),
    ).select("set_id", "n", "hash", (F.col("alone") + F.col("i")).alias("at"))
    parts = candidates.select(
        "set_id",
        "n",
        F.posexplode(
            F.zip_with(
                F.concat(F.array(F.lit(0)), F.slice("ends", 1, len(STRETCH_ENDS))),
                "ends",
                lambda start, end: F.slice("hashes", start + 1, end - start),
            )
        ).alias("part", "hashes"),
    ).where(F.size("hashes") > 0)
    links = stage(_links(_typical_pairs(postings, percent), parts, percent), f"{base}/typical-links")
    grouped = components(links).select(F.col("node").alias("set_id"), F.col("label").alias("comp"))
    labelled = postings.join(grouped, "set_id", "left").withColumn("comp", F.coalesce("comp", "set_id"))
    labelled = stage(labelled, f"{base}/postings")
    more = stage(_links(_open_pairs(labelled, percent), parts, percent), f"{base}/open-links")
    labels = components(links.union(more)).select(F.col("node").alias("set_id"), "label")
    members = sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    roots = members.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    return (
        signatures.join(members.join(roots, "label").select("set_id", "component_id"), "set_id", "left")
        .select("doc_id", "text_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are lower-cased in A-Z.  Two rows are linked when their sets of
    ``size``-word shingles have a Jaccard similarity of ``percent`` / 100 or
    more; ``component_id`` is the smallest doc_id reachable over links.  Rows
    without words are linked with nothing.  Repeated rows stay, each with the
    same result; a null doc_id never becomes a component_id unless the whole
    component has none.  Shingles and sets are compared by 64-bit hashes.
    """
    return _text_groups(docs, percent, size).drop("text_id")


def without_copies(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest doc_id.

    Rows without words are copies of nothing and stay, as do rows without a
    doc_id.  Of rows that repeat the same doc_id and text one stays.
    """
    groups = _text_groups(docs, percent, size).where("doc_id != component_id")
    extra = groups.select(F.col("doc_id").alias("of_doc"), "text_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    same_row = (docs["doc_id"] == extra["of_doc"]) & (F.xxhash64(docs["text"]) == extra["text_id"])
    kept = docs.join(extra, same_row, "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates()
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a data folder."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
