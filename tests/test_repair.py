"""The repair and the sync script, replayed in either order, leave exactly the source's distinct rows."""

import duckdb
import pytest

from pairdiff.operators.statements import change_statements
from pairdiff.plans.repair import repair_script
from pairdiff.plans.script import TablePair

# Made-up rows: copies, conflicts and null keys on both existing and missing source keys.
NEW = [(1, 1, "a"), (1, 2, "b"), (2, 1, None), (3, 1, "it"), (3, 1, "it"), (4, 1, "new"), (6, 1, "six")]
LIVE = [
    (1, 1, "a"), (1, 1, "a"), (1, 2, "old"), (1, 2, "older"), (2, 1, "x"), (2, 1, "x"), (3, 1, "was"),
    (5, 1, "gone"), (5, 1, "gone"), (None, 1, "n"), (None, 1, "m"), (7, None, None), (6, 1, "six"), (8, 8, "out"),
]
SCHEMA = "a bigint, b bigint, t string"


@pytest.fixture
def repaired(spark, tmp_path):
    pair = TablePair("links", spark.createDataFrame(NEW, SCHEMA), spark.createDataFrame(LIVE, SCHEMA), ("a", "b"))
    report = repair_script(spark, [pair], "db", str(tmp_path / "repair"))
    return pair, report.collect(), tmp_path / "repair"


def test_broken_keys_are_reported_once(repaired):
    got = sorted((r.delete_statement.split("WHERE ")[1], r.reason, r.live_rows, r.insert_statement is None) for r in repaired[1])
    assert got == [
        ("`a` IS NULL AND `b`=1;", "null_key", 2, True),
        ("`a`=1 AND `b`=1;", "repeat", 2, False),
        ("`a`=1 AND `b`=2;", "conflict", 2, False),
        ("`a`=2 AND `b`=1;", "repeat", 2, False),
        ("`a`=5 AND `b`=1;", "repeat", 2, True),
        ("`a`=7 AND `b` IS NULL;", "null_key", 1, True),
    ]


@pytest.mark.parametrize("repair_first", [True, False])
def test_both_scripts_leave_the_source_rows(spark, repaired, repair_first):
    pair, _, folder = repaired
    files = sorted(folder.glob("script/attempt*/part-*"))
    repair = "\n".join(f.read_text() for f in files)
    assert repair.index("BEGIN;") < repair.index("DELETE") < repair.rindex("DELETE") < repair.index("INSERT") < repair.index("COMMIT;")
    repair = repair[repair.index("BEGIN;") + 6 : repair.index("COMMIT;")]
    rows = change_statements(pair.source, pair.target, "links", pair.keys).orderBy("section_idx", "ord").collect()
    sync = "\n".join(r.statement for r in rows)
    con = duckdb.connect()
    con.execute("CREATE TABLE links (a BIGINT, b BIGINT, t VARCHAR)")
    con.executemany("INSERT INTO links VALUES (?, ?, ?)", LIVE)
    for script in (repair, sync) if repair_first else (sync, repair):
        con.execute(script.replace("`", '"'))
    assert sorted(con.execute("SELECT * FROM links").fetchall()) == sorted(set(NEW))


def test_a_key_torn_in_the_source_is_left_out(spark, tmp_path):
    new = spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], SCHEMA)
    live = spark.createDataFrame([(1, 1, "a"), (1, 1, "a")], SCHEMA)
    assert repair_script(spark, [TablePair("links", new, live, ("a", "b"))], "db", str(tmp_path / "r")).count() == 0
