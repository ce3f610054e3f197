"""The sync script: order, counts, statement text, resumption and rollback."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from pairdiff.jobs import catalog as C
from pairdiff.jobs import scripts
from pairdiff.jobs import sql as expected_sql
from pairdiff.plans import script as P
from pairdiff.sources.staging import fresh_name, new_run_dir

from .helpers import duck


def by_seq(df):
    return [tuple(r) for r in df.orderBy("seq").collect()]


def test_script_order_and_frame(spark, sf001):
    rows = by_seq(scripts.sync_database_script(spark, sf001))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert [r[3] for r in rows[:3]] == [
        "SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;",
        "USE `guide_live`;",
        "BEGIN;",
    ]
    assert [r[3] for r in rows[-2:]] == ["COMMIT;", "SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;"]
    order = [e.name for e in C.ENTITIES]
    blocks = []
    for _, section, table, _ in rows[3:-2]:
        if not blocks or blocks[-1] != (table, section):
            blocks.append((table, section))
    rank = [(order.index(t), ["delete", "update", "insert"].index(s)) for t, s in blocks]
    assert rank == sorted(rank) and len(set(blocks)) == len(blocks)


def test_person_statements_match_expected_text(spark, sf001):
    got = scripts.person_sync_table_script(spark, sf001).collect()
    mine = sorted(
        [("delete", r["statement"]) for r in got if r["section"] == "delete"]
        + [("update", r["statement"]) for r in got if r["section"] == "update"]
        + [
            ("insert", line.rstrip(",;"))
            for r in got
            if r["section"] == "insert"
            for line in r["statement"].split("\n")[1:]
        ]
    )
    want = sorted(duck(sf001).execute(expected_sql.load("person_sync_statements")).fetchall())
    assert mine == want
    inserts = [r for r in got if r["section"] == "insert"]
    assert all(1 <= r["rows"] <= 200 for r in inserts)
    assert all(
        r["statement"].startswith(
            "INSERT INTO `person`(`nid`,`strname`,`dtbirth`,`dtdeath`,`bmale`,`strdescription`) VALUES\n("
        )
        for r in inserts
    )


def test_text_files_hold_the_statements_in_order(spark, sf001):
    out = new_run_dir(spark, "text")
    rows = by_seq(scripts.sync_database_script(spark, sf001, out))
    done = [n for n in os.listdir(out) if n.startswith("script-") and n.endswith(".done.json")]
    assert len(done) == 1
    folder = os.path.join(out, done[0][: -len(".done.json")])
    (attempt,) = os.listdir(folder)
    parts = sorted(p for p in os.listdir(os.path.join(folder, attempt)) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(folder, attempt, p), encoding="utf-8") as fh:
            lines.append(fh.read())
    assert "".join(lines) == "".join(r[3] + "\n" for r in rows)


def test_resume_skips_finished_tables_and_ignores_partial_output(spark, sf001):
    out = new_run_dir(spark, "resume")
    first = by_seq(scripts.sync_database_resume(spark, sf001, out))
    # Made up for the test: the leftovers of a stopped attempt, a folder with no completion marker.
    stray = os.path.join(out, "parts", "0000-person", fresh_name("attempt"))
    os.makedirs(stray)
    with open(os.path.join(stray, "part-00000.parquet"), "w") as fh:
        fh.write("interrupted")
    written = sorted(os.path.join(d, f) for d, _, files in os.walk(os.path.join(out, "parts")) for f in files)
    second = by_seq(scripts.sync_database_resume(spark, sf001, out))
    assert first == second
    # Finished tables are taken as they are: the second run writes no part.
    assert written == sorted(os.path.join(d, f) for d, _, files in os.walk(os.path.join(out, "parts")) for f in files)


def test_changed_input_table_is_redone(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in C.all_tables():
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), work)
    out = new_run_dir(spark, "resume-changed")
    scripts.sync_database_resume(spark, work, out)
    # Change the export's channel table: drop one channel.
    changed = spark.read.parquet(os.path.join(sf001, "channel_new.parquet")).where(F.col("nid") != 104)
    replacement = os.path.join(work, "channel_new_next")
    changed.coalesce(1).write.parquet(replacement)
    (part,) = [p for p in os.listdir(replacement) if p.endswith(".parquet")]
    os.replace(os.path.join(replacement, part), os.path.join(work, "channel_new.parquet"))
    resumed = by_seq(scripts.sync_database_resume(spark, work, out))
    fresh = by_seq(scripts.sync_database_script(spark, work))
    assert resumed == fresh


def test_gated_script_equals_ungated(spark, sf001):
    assert by_seq(scripts.checksum_gated_sync(spark, sf001)) == by_seq(scripts.sync_database_script(spark, sf001))


def test_missing_target_column_stops_the_sync(spark, sf001):
    pairs = scripts.guide_pairs(spark, sf001)
    broken = [P.TablePair(p.name, p.source, p.target.drop("strname") if p.name == "person" else p.target, p.keys) for p in pairs]
    with pytest.raises(Exception, match="strname"):
        P.sync_script(spark, broken, "db", new_run_dir(spark, "broken"))


def statement_units(rows):
    """(table, section, text) per DELETE/UPDATE statement and per INSERT tuple."""
    out = []
    for _, section, table, statement in rows:
        if section == "insert":
            out += [(table, "insert", line.rstrip(",;")) for line in statement.split("\n")[1:]]
        elif section != "frame":
            out.append((table, section, statement))
    return sorted(out)


def test_bulk_insert_query_tuples_are_the_insert_rows(spark, sf001):
    got = sorted(
        line.rstrip(",;")
        for r in scripts.person_bulk_insert_statements(spark, sf001).collect()
        for line in r["statement"].split("\n")[1:]
    )
    want = sorted(t for s, t in duck(sf001).execute(expected_sql.load("person_sync_statements")).fetchall() if s == "insert")
    assert got == want


def test_script_size_equals_the_written_text(spark, sf001):
    out = new_run_dir(spark, "size")
    scripts.sync_database_script(spark, sf001, out)
    (done,) = [n for n in os.listdir(out) if n.startswith("script-") and n.endswith(".done.json")]
    folder = os.path.join(out, done[: -len(".done.json")])
    (attempt,) = os.listdir(folder)
    written = sum(
        os.path.getsize(os.path.join(folder, attempt, p)) for p in os.listdir(os.path.join(folder, attempt)) if p.startswith("part-")
    )
    sizes = scripts.sync_script_size(spark, sf001).collect()
    assert sum(r["bytes"] for r in sizes) == written
    assert {r["section"] for r in sizes} <= {"frame", "delete", "update", "insert"}
