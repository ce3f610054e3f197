"""Nearest vectors against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from pairdiff.llm import nearest_vectors as N

SCHEMA = "vec_id bigint, embedding array<float>, leaf string"


def true_neighbours(rows, k):
    usable = {
        (i, tuple(v))
        for i, v, *_ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    out = {}
    for q, a in usable:
        if q % 20 == 0:
            scores = [(-sum(float(x) * float(y) for x, y in zip(a, b)), i) for i, b in usable if i != q]
            out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append(r.vec_id)
    return out


def test_recall_with_a_third_of_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    got = found(N.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0))
    want = true_neighbours(rows, 20)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9
    copies = [i for i in got[0] if i % 3 == 0]
    assert copies == list(range(3, 3 * len(copies) + 3, 3))


def test_odd_rows_take_no_part(spark):
    rows = [
        (0, [1.0, 2.0], None),
        (0, [1.0, 2.0], None),
        (1, [2.0, 1.0], None),
        (2, [2.0, 1.0], None),
        (3, [5.0], None),
        (4, None, None),
        (5, [0.0, 0.0], None),
        (6, [None, 9.0], None),
        (7, [float("nan"), 9.0], None),
        (8, [float("inf"), 9.0], None),
        (20, [], None),
        (40, [-1.0, -1.0], None),
        (None, [9.0, 9.0], None),
    ]
    got = found(N.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, recall=1.0))
    assert got == {0: [3, 1, 2, 40], 40: [0, 1, 2, 3]}
    none = spark.createDataFrame([], SCHEMA)
    assert N.nearest(none, F.col("vec_id") % 20 == 0).collect() == []


def test_large_leaves_take_several_shards():
    first, pieces = N.shards({0: 10, 1: 250, 2: 30, 3: 80}, 5, 100)
    spans = [set(range(a, a + n)) for a, n in zip(first.tolist(), pieces.tolist())]
    assert [len(s) for s in spans] == [1, 3, 1, 1, 1]
    assert not spans[1] & (spans[0] | spans[2] | spans[3])


def test_best_bins_open_every_leaf_once():
    rng = np.random.default_rng(1)
    tree = N.grow_tree(rng.normal(size=(900, 6)))
    opened = N.best_bins(tree, rng.normal(size=(5, 6)), tree.n_leaves + 3)
    assert tree.n_leaves > 8
    assert all(sorted(row) == list(range(tree.n_leaves)) for row in opened.tolist())
