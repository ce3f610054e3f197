"""Updates of a unique column, replayed one by one."""

import random
import re

import pytest

from pairdiff.operators.unique_updates import ordered_updates

SCHEMA = "id bigint, name string, low string"


def replay(spark, new, live):
    """Replay the updates on what is left after the deletes, checking every step; returns the number of updates of each id."""
    source, target = (spark.createDataFrame([(i, n, None) for i, n in rows.items()], SCHEMA) for rows in (new, live))
    steps = ordered_updates(source, target.union(target), ["id"], "name", "t").orderBy("seq").collect()
    held, times = {i: n for i, n in live.items() if i in new}, {}
    assert [r.seq for r in steps] == list(range(1, len(steps) + 1))
    for r in steps:
        old = "`name` IS NULL" if held[r.id] is None else f"`name`='{held[r.id]}'"
        value = "NULL" if r.name is None else f"'{r.name}'"
        assert r.statement == f"UPDATE `t` SET `name`={value} WHERE `id`={r.id} AND {old};"
        held[r.id] = r.name
        times[r.id] = times.get(r.id, 0) + 1
        names = [n for n in held.values() if n is not None]
        assert len(names) == len(set(names))
        assert r.name == new[r.id] or r.name not in {*new.values(), *live.values()}
    assert held == {i: n for i, n in new.items() if i in live}
    assert times.keys() == {i for i in held if new[i] != live[i]}
    return times


def test_chains_rings_and_nulls(spark):
    new = {1: "b", 2: "a", 3: "c", 4: "e", 5: "f", 6: "free", 7: None, 8: "~x", 9: "n", 12: "was-null", 20: "z"}
    live = {1: "a", 2: "b", 3: "c", 4: "d", 5: "e", 6: "f", 7: "n", 8: None, 9: None, 11: "~~gone", 12: None, 13: "free"}
    times = replay(spark, new, live)
    assert sum(times.values()) == len(times) + 1 and times[1] == 2


def test_random_permutations(spark):
    rng = random.Random(11)
    names = [f"n{i}" for i in range(400)]
    new = dict(enumerate(rng.sample(names, 300)))
    live = {i: n for i, n in enumerate(rng.sample(names, 330), start=-10)}
    replay(spark, new, live)


def test_one_long_ring_and_one_long_chain(spark):
    new = {i: str(i) for i in range(260)}
    live = {i: str((i + 1) % 130) if i < 130 else str(i + 1) for i in range(260)}
    times = replay(spark, new, live)
    assert [i for i, n in times.items() if n == 2] == [0]


def test_repeated_values_are_an_error(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "b", None)], SCHEMA)
    same = spark.createDataFrame([(1, "a", None), (2, "a", None)], SCHEMA)
    with pytest.raises(ValueError, match="not unique"):
        ordered_updates(rows, same, ["id"], "name", "t")
    assert ordered_updates(rows, rows, ["id"], "name", "t").isEmpty()
