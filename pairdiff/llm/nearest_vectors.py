"""Nearest vectors by inner product, found through a tree of k-means clusters.

A bounded sample of the vectors shapes the tree: each node's vectors are split
into a few clusters until a cluster is small.  Every vector is then filed under
one leaf.  A query opens the leaves best bin first: a priority queue holds the
nodes seen so far, the one whose centre has the largest inner product with the
query comes off next, and its children go on.

How many leaves a query opens isn't fixed.  The true neighbours of some sample
queries are found by comparing them with all vectors, and the visits widen until
the leaves opened hold the share of them that is asked for.

Leaves lie in shards of bounded size.  A query travels once to each shard that
holds a leaf it opens, and shards with many queries are copied for slices of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairdiff.sources.staging import new_run_dir, stage

#: At most about so many vectors shape the tree, and so many queries set the number of visits.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 200
BRANCHES, LEAF_VECTORS, ROUNDS = 8, 64, 8
SHARD_VECTORS, SLICE_QUERIES = 1 << 16, 1 << 18
SCORES_AT_ONCE = 1 << 22
#: Scores this close to the last place are computed again, in a fixed order of summation.
SLACK = 1e-9


@dataclass(frozen=True)
class Tree:
    """Nodes in preorder: the centre of each and its children; ``leaf`` numbers those without, else -1."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    @property
    def n_leaves(self) -> int:
        return int(self.leaf.max()) + 1


def _clusters(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The cluster of each vector after some rounds of k-means."""
    centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(ROUNDS):
        nearest = _nearest(vectors, centres)
        centres = np.array([vectors[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return _nearest(vectors, centres)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres * centres).sum(1) / 2, axis=1)


def grow_tree(vectors: np.ndarray, seed: int = 0) -> Tree:
    """The cluster tree of some sample vectors."""
    rng = np.random.default_rng(seed)
    centres: list[np.ndarray] = []
    children: list[list[int]] = []

    def grow(members: np.ndarray) -> int:
        node = len(centres)
        centres.append(members.mean(0))
        children.append([])
        if len(members) > LEAF_VECTORS:
            cluster = _clusters(members, rng)
            parts = [members[cluster == k] for k in range(BRANCHES) if (cluster == k).any()]
            if len(parts) > 1:
                children[node] = [grow(part) for part in parts]
        return node

    grow(vectors)
    ends = np.array([not c for c in children])
    return Tree(np.array(centres), children, np.where(ends, np.cumsum(ends) - 1, -1))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector: from the root always on to the nearest centre."""
    at = np.zeros(len(vectors), dtype=np.int64)
    for node, below in enumerate(tree.children):
        here = np.flatnonzero(at == node) if below else ()
        if len(here):
            at[here] = np.array(below)[_nearest(vectors[here], tree.centres[below])]
    return tree.leaf[at]


def best_bins(tree: Tree, queries: np.ndarray, visits: int) -> np.ndarray:
    """For each query the first ``visits`` leaves in the order in which it opens them."""
    visits = min(visits, tree.n_leaves)
    out = np.empty((len(queries), visits), dtype=np.int64)
    leaf = tree.leaf.tolist()
    for i, likeness in enumerate((-queries @ tree.centres.T).tolist()):
        queue, found = [(likeness[0], 0)], 0
        while found < visits:
            node = heapq.heappop(queue)[1]
            if leaf[node] >= 0:
                out[i, found] = leaf[node]
                found += 1
            for child in tree.children[node]:
                heapq.heappush(queue, (likeness[child], child))
    return out


def matrix(column: pa.Array, size: int, dtype: str) -> np.ndarray:
    """Packed vectors as rows of doubles; those shorter than ``size`` end in zeros."""
    rows = [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]
    if any(len(r) != size for r in rows):
        rows = [np.pad(r, (0, size - len(r))) for r in rows]
    return np.concatenate(rows).astype(np.float64).reshape(-1, size) if rows else np.empty((0, size))


def best(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores of each number in ``q``, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, q))
    return order[np.arange(len(order)) - np.searchsorted(q[order], q[order]) < k]


def best_pairs(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, row of the vector, score) of each query's ``k`` nearest vectors of other ids."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    near = (scores >= (last - SLACK * np.maximum(np.abs(last), 1))[:, None]) & (scores > -np.inf)
    q, v = np.nonzero(near)
    exact = (queries[q] * vectors[v]).sum(axis=1)
    keep = best(q, ids[v], exact, k)
    return q[keep], v[keep], exact[keep]


def without_spare_copies(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the ``k`` nearest: of equal vectors those with the ``k`` + 1 smallest ids, each id once.

    All others lose their ties against these.
    """
    if not len(ids):
        return np.empty(0, dtype=np.int64)
    order = np.lexsort((ids, *vectors.T))
    other = np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1))
    keep = other | np.append(True, ids[order[1:]] != ids[order[:-1]])
    order, other = order[keep], other[keep]
    first = np.maximum.accumulate(np.where(other, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - first <= k]


def packed(vectors: DataFrame) -> tuple[DataFrame, str]:
    """(vec_id, vector) of the usable rows, the vector as bytes, and the bytes' type.

    Without part are vectors that are null, zero or hold null or non-finite components.
    """
    dtype = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(x, dtype=dtype).tobytes() for x in batch.column("embedding").to_pylist()]
            yield pa.record_batch([batch.column("vec_id"), pa.array(rows, type=pa.binary())], names=["vec_id", "vector"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    return usable.select("vec_id", "embedding").mapInArrow(run, "vec_id bigint, vector binary"), dtype


def _sample(vectors: DataFrame, n: int, most: int) -> pa.Table:
    """About ``most`` of ``n`` rows, drawn evenly."""
    return vectors.sample(min(1.0, most / n), seed=1).limit(2 * most).toArrow()


def visits_needed(filed: DataFrame, asked: pa.Table, tree: Tree, dtype: str, k: int, recall: float) -> int:
    """How many leaves to open so that the ``asked`` queries find the share ``recall`` of their true neighbours."""
    size = tree.centres.shape[1]
    query_ids, queries = asked["vec_id"].to_numpy(), matrix(asked["vector"], size, dtype)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, dtype=np.int64)] * 3 + [np.empty(0)]
        for batch in batches:
            ids, leaves, vectors = batch["vec_id"].to_numpy(), batch["leaf"].to_numpy(), matrix(batch["vector"], size, dtype)
            own = without_spare_copies(vectors, ids, k)
            q, v, score = best_pairs(queries, query_ids, vectors[own], ids[own], k)
            kept = [np.concatenate(x) for x in zip(kept, (q, ids[own][v], leaves[own][v], score))]
            top = best(kept[0], kept[1], kept[3], k)
            kept = [x[top] for x in kept]
        yield pa.record_batch([pa.array(x) for x in kept], names=["query", "vec_id", "leaf", "score"])

    found = filed.mapInArrow(run, "query bigint, vec_id bigint, leaf bigint, score double")
    true = _ranked(found, ["query"], k).select("query", "leaf").toArrow()
    if not true.num_rows:
        return 1
    opened_at = np.argsort(best_bins(tree, queries, tree.n_leaves), axis=1)[true["query"].to_numpy(), true["leaf"].to_numpy()]
    visits = 1
    while (opened_at < visits).mean() < recall:
        visits += 1
    return visits


def _ranked(found: DataFrame, query: list[str], k: int) -> DataFrame:
    best_first = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def shards(sizes: dict[int, int], n_leaves: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each leaf's first shard and its number of shards; small leaves share one, large ones take several."""
    first, pieces = np.zeros(n_leaves, dtype=np.int64), np.ones(n_leaves, dtype=np.int64)
    shard, room = 0, most
    for leaf in range(n_leaves):
        n = sizes.get(leaf, 0)
        if n > room:
            shard, room = shard + 1, most
        first[leaf], pieces[leaf] = shard, max(-(-n // most), 1)
        shard, room = shard + int(pieces[leaf]) - 1, room - n if n <= most else 0
    return first, pieces


def _leaf_bins(members: pa.Table, size: int, dtype: str, k: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The ids and vectors of each leaf."""
    ids, leaves, vectors = members["vec_id"].to_numpy(), members["leaf"].to_numpy(), matrix(members["vector"], size, dtype)
    own = without_spare_copies(vectors, ids, k)
    own = own[np.argsort(leaves[own], kind="stable")]
    found, starts = np.unique(leaves[own], return_index=True)
    return {leaf: (ids[part], vectors[part]) for leaf, part in zip(found.tolist(), np.split(own, starts[1:]))}


def _search(asked: pa.RecordBatch, bins: dict, size: int, dtype: str, k: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of some queries in the leaves of ``bins`` that they open, a few queries at a time."""
    step = max(SCORES_AT_ONCE // max(len(ids) for ids, _ in bins.values()), 1)
    for start in range(0, asked.num_rows, step):
        part = asked.slice(start, step)
        query_ids, queries, opens = part["vec_id"].to_numpy(), matrix(part["vector"], size, dtype), part["opens"]
        owner, leaves = np.repeat(np.arange(len(part)), opens.value_lengths().to_numpy()), opens.flatten().to_numpy()
        found = [(owner[:0], owner[:0], np.empty(0))]
        for leaf in np.intersect1d(leaves, list(bins)).tolist():
            ids, vectors = bins[leaf]
            who = owner[leaves == leaf]
            q, v, score = best_pairs(queries[who], query_ids[who], vectors, ids, k)
            found.append((who[q], ids[v], score))
        q, ids, score = (np.concatenate(x) for x in zip(*found))
        top = best(q, ids, score, k)
        keys = part.select(["vec_id", "mark"]).take(pa.array(q[top]))
        yield pa.record_batch([*keys.columns, pa.array(ids[top]), pa.array(score[top])], names=["query_id", "mark", "vec_id", "score"])


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch, cut where the column's value changes."""
    values = batch[column].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) with ``is_query``.

    Nearness is the inner product in double precision, ties go to the smaller
    vec_id.  ``recall`` is the share of true neighbours to be found on average.
    A query doesn't find vectors of its own vec_id.  Repeated rows count once;
    different vectors under one vec_id each stand for themselves.  Null, zero and
    non-finite vectors and null ids take no part, a vector shorter than others
    counts as ending in zeros, and other columns are left out.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "nearest")
    rows, dtype = packed(vectors)
    rows = stage(rows, f"{folder}/vectors").withColumn("asks", F.coalesce(is_query, F.lit(False)))
    n, n_queries, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.octet_length("vector"))).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size //= np.dtype(dtype).itemsize
    tree = grow_tree(matrix(_sample(rows, n, SAMPLE_VECTORS)["vector"], size, dtype))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(leaves_of(tree, matrix(batch["vector"], size, dtype))))

    filed = stage(rows.mapInArrow(file, "vec_id bigint, vector binary, asks boolean, leaf bigint"), f"{folder}/filed")
    queries = filed.where("asks").select("vec_id", "vector")
    visits = visits_needed(filed.drop("asks"), _sample(queries, n_queries, SAMPLE_QUERIES), tree, dtype, k, recall)
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    first, pieces = shards(sizes, tree.n_leaves, min(SHARD_VECTORS, max(-(-n // spark.sparkContext.defaultParallelism), 1 << 10)))
    n_shards, n_slices = int((first + pieces).max()), -(-n_queries // SLICE_QUERIES)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = best_bins(tree, matrix(batch["vector"], size, dtype), visits)
            visited = []
            for query, leaves in enumerate(opened.tolist()):
                by_shard: dict[int, list[int]] = {}
                for leaf in leaves:
                    for shard in range(first[leaf], first[leaf] + pieces[leaf]):
                        by_shard.setdefault(shard, []).append(leaf)
                visited += [(query, shard, opens) for shard, opens in by_shard.items()]
            query, shard, opens = zip(*visited) if visited else ((), (), ())
            rows = batch.take(pa.array(query, pa.int64()))
            rows = rows.append_column("shard", pa.array(shard, pa.int64()))
            yield rows.append_column("opens", pa.array(opens, pa.list_(pa.int64())))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members, bins = None, [], {}
        for part in (run for batch in batches for run in _runs(batch, "cell")):
            if part["cell"][0] != cell:
                cell, members, bins = part["cell"][0], [], {}
            asks = part["opens"].is_valid()
            members.append(part.filter(pc.invert(asks)))
            asked = part.filter(asks)
            if asked.num_rows:
                bins = bins or _leaf_bins(pa.Table.from_batches(members), size, dtype, k)
                yield from _search(asked, bins, size, dtype, k)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            yield batch.append_column("shard", pa.array(first[leaf] + batch["piece"].to_numpy() % pieces[leaf]))

    # Every slice of queries meets a copy of the shard; in each cell the vectors come before the queries.
    slice_of = F.pmod(F.xxhash64("vec_id"), F.lit(n_slices))
    members = (
        filed.select("vec_id", "vector", "leaf", F.pmod(F.hash("vec_id"), F.lit(1 << 20)).cast("bigint").alias("piece"))
        .mapInArrow(place, "vec_id bigint, vector binary, leaf bigint, piece bigint, shard bigint")
        .withColumn("slice", F.explode(F.expr(f"sequence(0L, {n_slices - 1}L)")))
    )
    asked = queries.mapInArrow(ask, "vec_id bigint, vector binary, shard bigint, opens array<bigint>").withColumn("slice", slice_of)
    cells = (
        members.unionByName(asked, allowMissingColumns=True)
        .select((F.col("shard") * n_slices + F.col("slice")).alias("cell"), "vec_id", "vector", F.xxhash64("vector").alias("mark"), "leaf", "opens")
        .repartition(n_shards * n_slices, "cell")
        .sortWithinPartitions("cell", F.col("opens").isNotNull())
    )
    found = cells.mapInArrow(search, "query_id bigint, mark bigint, vec_id bigint, score double").distinct()
    return _ranked(found, ["query_id", "mark"], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
