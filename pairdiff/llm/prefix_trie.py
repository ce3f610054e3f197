"""The trie of conversations: one node for each distinct opening of one or more of them.

A conversation is written as a path: after each turn a digest of all turns so
far.  In the sorted list of paths the members of a node are neighbours, and two
neighbours share as many openings as leading digests.  Range minimums over those
shared lengths, kept in a sparse table, tell how far a node reaches: for every
opening of every conversation, the first and last member are found by binary
searches of their own.  No walk over the trie is needed, and no stack.

Paths are sorted over all tasks, copies of one conversation too.  A task looks at
a block of paths at a time and gives each node's share in it; shares are sums and
minimums, so they merge, and what blocks can't see of their neighbours is put
right from one row a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairdiff.sources.staging import new_run_dir, stage

#: Bytes of a digest; the root has a digest of zeros.
STEP = 16
ROOT = bytes(STEP)
SHARES = (
    "node binary, depth bigint, parent binary, parent_low bigint, low bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved bigint, open boolean, first_end bigint, ends string, sizes array<bigint>"
)

NAMES = [field.split()[0] for field in SHARES.split(", ")]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests after each turn, side by side, and the texts' lengths in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * STEP)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"), allowMissingColumns=True)
    told = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for digests in batch["digests"].to_pylist():
                path = [ROOT]
                for digest in digests:
                    path.append(hashlib.sha256(path[-1] + digest).digest()[:STEP])
                out.append(b"".join(path[1:]))
            yield pa.record_batch([batch["conv_id"], pa.array(out, pa.binary()), batch["sizes"]], names=["conv_id", "path", "sizes"])

    return told.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.bytes").alias("sizes")).mapInArrow(
        run, "conv_id bigint, path binary, sizes array<bigint>"
    )


def minimums(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: row k holds the minimum of each 2^k values in a row."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def range_minimum(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from ``first`` to ``last``, both included."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), dtype=table[0].dtype)
    for k in np.unique(level).tolist():
        at = level == k
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] - 2**k + 1])
    return out


def extents(shared: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last path that share the first ``depth`` turns of the path ``at``.

    ``shared[i]`` is what the paths i and i + 1 share.  Both ends are searched in
    steps of halving length: a step is taken if nothing shorter lies within it.
    """
    left, right = at.copy(), at.copy()
    for k, level in reversed(list(enumerate(minimums(shared)))):
        if not len(level):
            continue
        onward = right + 2**k <= len(shared)
        onward[onward] = level[right[onward]] >= depth[onward]
        right[onward] += 2**k
        back = left >= 2**k
        back[back] = level[left[back] - 2**k] >= depth[back]
        left[back] -= 2**k
    return left, right


class Block:
    """Some neighbouring paths in sorted order, flattened: ``start`` is each path's first place."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["conv_id"].to_numpy()
        raw = batch["path"].to_pylist()
        self.length = np.array([len(p) // STEP for p in raw], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.digests = b"".join(raw)
        self.steps = np.frombuffer(self.digests, dtype=np.int64).reshape(-1, STEP // 8)
        self.sums = np.concatenate([[0], np.cumsum(batch["sizes"].flatten().to_numpy())])
        self.first, self.last = raw[0], raw[-1]

    def bytes_up_to(self, path: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Bytes of the first ``depth`` texts of each path."""
        return self.sums[self.start[path] + np.maximum(depth, 0)] - self.sums[self.start[path]]

    def shared(self) -> np.ndarray:
        """How many turns each path shares with the next one."""
        both = np.minimum(self.length[:-1], self.length[1:])
        owner = np.repeat(np.arange(len(both)), both)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(both) - both, both)
        same = (self.steps[self.start[owner] + step] == self.steps[self.start[owner + 1] + step]).all(axis=1)
        return np.bincount(owner[same], minlength=len(both))

    def digest(self, path: np.ndarray, depth: np.ndarray) -> list[bytes]:
        """The digest of each path's first ``depth`` turns."""
        ends = (self.start[path] + depth) * STEP
        return [self.digests[end - STEP : end] if d else ROOT for end, d in zip(ends.tolist(), depth.tolist())]


def leading(a: bytes, b: bytes) -> int:
    """How many digests two paths share."""
    n = 0
    while n < min(len(a), len(b)) and a[n : n + STEP] == b[n : n + STEP]:
        n += STEP
    return n // STEP


def block_shares(block: Block, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Each node's share in a block, given the paths next to it.

    A path brings new nodes beyond what it shares with the path before it, and
    is a leaf unless the next one goes on from it.  The texts that it shares are
    the bytes that a common store of openings saves, less those above the node.
    """
    n, shared = len(block.ids), block.shared()
    old = np.concatenate([[leading(before, block.first) if before is not None else 0], shared])
    ahead = np.append(shared, leading(block.last, after) if after is not None else -1)
    at = np.repeat(np.arange(n), block.length + 1)
    depth = np.arange(len(at)) - np.repeat(block.start + np.arange(n), block.length + 1)
    left, right = extents(shared, at, depth)
    own = left == at  # each node once, at its first member
    left, right, depth = left[own], right[own], depth[own]
    count = right - left + 1

    leaves = np.concatenate([[0], np.cumsum(ahead < block.length)])
    told = np.concatenate([[0], np.cumsum(block.bytes_up_to(np.arange(n), old))])
    fresh = old[left] < depth
    above = block.bytes_up_to(left, depth - 1)
    saved = told[right + 1] - told[left] - count * above + np.where(fresh, above - block.bytes_up_to(left, old[left]), 0)
    # A child begins where a path leaves the one before it at the node's depth.
    branches = np.sort((old * n + np.arange(n))[block.length > old])
    children = np.searchsorted(branches, depth * n + right, "right") - np.searchsorted(branches, depth * n + left, "left")
    children += fresh & (block.length[left] > depth)

    smallest = minimums(block.ids)
    up_left, up_right = extents(shared, left, depth - 1)
    inner = (up_left > 0) & (up_right < n - 1)
    # Copies stand next to each other, shortest paths first: a node's own conversations open its interval.
    same = np.append((shared == block.length[:-1]) & (shared == block.length[1:]), False)
    copies_end = np.flatnonzero(~same)
    stop = copies_end[np.searchsorted(copies_end, left)] + 1
    ends = [
        ",".join(map(str, block.ids[a:b].tolist())) if whole else None
        for a, b, whole in zip(left.tolist(), stop.tolist(), (block.length[left] == depth).tolist())
    ]
    parents = [None if known or not d else p for p, known, d in zip(block.digest(left, np.maximum(depth - 1, 0)), inner.tolist(), depth.tolist())]
    columns = [
        pa.array(block.digest(left, depth), pa.binary()),
        pa.array(depth),
        pa.array(parents, pa.binary()),
        pa.array(range_minimum(smallest, up_left, up_right), mask=~inner | (depth == 0)),
        pa.array(range_minimum(smallest, left, right)),
        *(pa.array(x.astype(np.int64)) for x in (count, children, leaves[right + 1] - leaves[left], saved)),
        pa.array((left == 0) | (right == n - 1)),
        pa.array(block.ids[left], mask=block.length[left] != depth),
        pa.array(ends, pa.string()),
        pa.nulls(len(left), pa.list_(pa.int64())),
    ]
    return pa.record_batch(columns, names=NAMES)


def task_shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shares of all blocks of a task, and a row with its first path, its last one and the first one's sizes."""
    first, sizes, before, block = None, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        following = Block(batch)
        if block is None:
            first, sizes = following.first, batch["sizes"][0].as_py()
        else:
            yield block_shares(block, before, following.first)
            before = block.last
        block = following
    if block is not None:
        last = block_shares(block, before, None)
        yield last
        edge = {"node": first, "parent": block.last, "sizes": sizes}
        yield pa.record_batch([pa.array([edge.get(field.name)], field.type) for field in last.schema], names=NAMES)


def edge_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task counted too often or too little because it didn't know the last path of the task before it."""
    for batch in batches:
        rows = []
        for first, before, sizes in zip(*(batch[c].to_pylist() for c in ("node", "before", "sizes"))):
            shared, told = leading(before, first), np.concatenate([[0], np.cumsum(sizes)]).tolist()
            goes_on = shared * STEP == len(before)
            for depth in range(shared + 1):
                node = first[(depth - 1) * STEP : depth * STEP] if depth else ROOT
                rows.append((node, depth, -int(depth < shared), -int(goes_on), int(told[shared] - told[max(depth - 1, 0)])))
        columns = zip(*rows) if rows else [()] * 5
        types = (pa.binary(), *[pa.int64()] * 4)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["node", "depth", "n_children", "n_leaves", "saved"])


def _ends_digests(parts: DataFrame) -> DataFrame:
    """(node, sha) over all parts of a node's list of conversations, in order; the list itself is never held."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for now, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if now == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256()
                digest.update(ends.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(node, digest.hexdigest())])

    return parts.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(run, "node binary, sha string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "sha"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), from the empty one.

    A conversation's turns are ordered by ``turn``, null first, ties by content.
    Null roles and texts count as empty.  ``conversations`` (conv_id) adds
    conversations that may have no turn at all; they only have the empty opening.
    Rows without conv_id are left out, and without conversations there is no row.
    Other columns are ignored.

    conv_id is the smallest conversation that starts with the opening, ``n_convs``
    their number; ``parent_conv_id`` that of the opening one turn shorter (null for
    the empty one); ``n_children`` the openings one turn longer; ``n_leaves`` and
    ``saved_tokens`` sum over the node and all below it: openings that none goes on
    from, and bytes of last texts that a shared store spares; ``ends_sha256`` is
    the digest of the comma-joined ids of the conversations that end here.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")
    told = stage(paths(turns, conversations), f"{folder}/paths")
    shares = (
        told.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(task_shares, SHARES)
    )
    shares = stage(shares.withColumn("task", F.spark_partition_id()), f"{folder}/shares")
    before = F.lag("parent").over(Window.orderBy("task"))
    edges = shares.where("depth IS NULL").select("node", "sizes", before.alias("before")).where("before IS NOT NULL")
    corrections = edges.mapInArrow(edge_corrections, "node binary, depth bigint, n_children bigint, n_leaves bigint, saved bigint")
    shares = shares.where("depth IS NOT NULL").drop("sizes", "task")
    nodes = (
        shares.unionByName(corrections, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.max("parent_low").alias("parent_low"),
            F.min("low").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves")],
            F.sum("saved").alias("saved_tokens"),
            F.coalesce(F.bool_or("open"), F.lit(False)).alias("open"),
            F.count("ends").alias("n_parts"),
            F.coalesce(F.min("ends"), F.lit("")).alias("ends"),
        )
    )
    nodes = stage(nodes, f"{folder}/nodes")
    # Only nodes that reach a block's edge can have children that don't know their parent's smallest conversation.
    wide = nodes.where("open").select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    known = nodes.where("parent IS NULL").withColumn("of_parent", F.col("parent_low"))
    nodes = known.unionByName(nodes.where("parent IS NOT NULL").join(wide, "parent"))
    parts = shares.where("ends IS NOT NULL").select("node", "first_end", "ends")
    long_lists = _ends_digests(parts.join(nodes.where("n_parts > 1").select("node"), "node", "left_semi"))
    return nodes.join(long_lists, "node", "left").select(
        "conv_id",
        "depth",
        F.col("of_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha", F.sha2("ends", 256)).alias("ends_sha256"),
    )
