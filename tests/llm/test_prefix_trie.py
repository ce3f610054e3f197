"""Openings of a few conversations, made up for the test, counted by hand."""

from hashlib import sha256

from pairdiff.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def rows_of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def ends(*ids):
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_openings(spark):
    turns = [
        (10, 1, "user", "hé", "clash"),
        (10, 2, "assistant", "yes", None),
        (9, 2, "assistant", "yes", None),
        (9, 1, "user", "hé", None),
        (8, None, "user", "hé", None),
        (7, 1, None, None, None),
        (None, 1, "user", "lost", None),
    ]
    got = prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(3,), (None,)], "conv_id bigint"))
    # conv_id, depth, parent, conversations, children, leaves, saved bytes, conversations that end
    assert rows_of(got) == sorted(
        [
            (3, 0, -1, 5, 2, 2, 2 * 3 + 3, ends(3)),
            (7, 1, 3, 1, 0, 1, 0, ends(7)),
            (8, 1, 3, 3, 1, 1, 2 * 3 + 3, ends(8)),
            (9, 2, 8, 2, 0, 1, 3, ends(9, 10)),
        ]
    )


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_turnless_conversations(spark):
    got = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(5,), (11,)], "conv_id bigint"))
    assert rows_of(got) == [(5, 0, -1, 2, 0, 1, 0, ends(5, 11))]
