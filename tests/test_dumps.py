"""Reading MySQL dumps: text as the dump tool writes it, escapes, column lists, and statements that are broken."""

import datetime as dt
import os

import pytest

from pairdiff.sources.dumps import DumpError, load_dump, statement_rows

SCHEMA = "id bigint, name string, born date, ok boolean, seen timestamp_ntz, raw binary, amount decimal(8,2)"

# A made-up dump in the default layout of the MySQL dump tool.
DUMP = r"""-- MySQL dump 10.13  Distrib 8.0.36, for Linux (x86_64)
--
-- Host: localhost    Database: guide
-- ------------------------------------------------------
/*!40101 SET @OLD_CHARACTER_SET_CLIENT=@@CHARACTER_SET_CLIENT */;

DROP TABLE IF EXISTS `person`;
CREATE TABLE `person` (
  `id` bigint NOT NULL COMMENT 'INSERT INTO `person` VALUES (9)',
  `name` longtext
) ENGINE=InnoDB;

--
-- Dumping data for table `person`
--

LOCK TABLES `person` WRITE;
/*!40000 ALTER TABLE `person` DISABLE KEYS */;
INSERT INTO `person` VALUES (1,'O\'Brien; \"x\"\\','1999-12-31',1,'2026-01-02 03:04:05.000006',_binary 'a\0\'',-12.50),(2,NULL,NULL,NULL,NULL,NULL,NULL),(3,'','0001-01-01',0,'2026-03-29 02:30:00',0xFF00,7);
INSERT INTO `person` VALUES (4,'NULL',NULL,'\0',NULL,'',0),(4,'),(5,\'x\');\nINSERT INTO `person` VALUES (6)','2000-02-29','',NULL,NULL,1e2);
/*!40000 ALTER TABLE `person` ENABLE KEYS */;
UNLOCK TABLES;
INSERT INTO `other table` VALUES (1,'a b','c''d %\% \Z');
-- Dump completed on 2026-12-20  2:00:00
""".replace("2000-02-29','',", "2000-02-29','\x01',")


def write(tmp_path, name, text):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def load(spark, path, **schemas):
    empty = {name: spark.createDataFrame([], schema).schema for name, schema in schemas.items()}
    return load_dump(spark, path, empty)


def test_values_of_every_type(spark, tmp_path):
    loaded = load(spark, write(tmp_path, "dump.sql", DUMP), person=SCHEMA, **{"other table": "a int, b string, c string", "absent": "a int"})
    rows = sorted((tuple(r) for r in loaded["person"].collect()), key=str)
    time = dt.datetime(2026, 1, 2, 3, 4, 5, 6)
    assert [(*r[:5], r[5] and bytes(r[5]), r[6] if r[6] is None else float(r[6])) for r in rows] == [
        (1, "O'Brien; \"x\"\\", dt.date(1999, 12, 31), True, time, b"a\0'", -12.5),
        (2, None, None, None, None, None, None),
        (3, "", dt.date(1, 1, 1), False, dt.datetime(2026, 3, 29, 2, 30), b"\xff\0", 7.0),
        (4, "),(5,'x');\nINSERT INTO `person` VALUES (6)", dt.date(2000, 2, 29), True, None, None, 100.0),
        (4, "NULL", None, False, None, b"", 0.0),
    ]
    assert [tuple(r) for r in loaded["other table"].collect()] == [(1, "a b", "c'd %\\% \x1a")]
    assert loaded["absent"].collect() == []


def test_column_lists_and_rows_on_lines_of_their_own(spark, tmp_path):
    text = "INSERT INTO `t` (`B`, `gone`, a) VALUES\n(1,2,3),\n( 4 , 5 , 6 );\nREPLACE INTO t VALUES (7,8);"
    rows = load(spark, write(tmp_path, "lists.sql", text), t="a int, b int")["t"].collect()
    assert sorted(tuple(r) for r in rows) == [(3, 1), (6, 4), (7, 8)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO `person` VALUES (1,'cut o",
        "INSERT INTO `person` VALUES (1,'a'),",
        "INSERT INTO `person` VALUES (1);",
        "INSERT INTO `person` VALUES (1,'a') (2,'b');",
        "INSERT INTO `person` VALUES (1,now());",
        "INSERT INTO `person` SELECT 1, 'a';",
        "INSERT INTO `person` VALUES ('one','a');",
    ],
)
def test_broken_inserts_name_their_table(spark, tmp_path, statement):
    path = write(tmp_path, "broken.sql", f"INSERT INTO `fine` VALUES (1);\n{statement}")
    with pytest.raises(Exception, match="dump of table person"):
        load(spark, path, person="id int, name string")


def test_a_large_file_is_read_in_several_tasks(spark, tmp_path):
    text = "".join(f"INSERT INTO `t` VALUES ({i},'{'x' * 900}'),({-i},'y');\n" for i in range(1, 3000))
    path = write(tmp_path, "large.sql", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        assert spark.read.text(path, lineSep=";\n").rdd.getNumPartitions() > 4
        got = load(spark, path, t="a int, b string")["t"]
        assert got.selectExpr("count(*)", "count(distinct a)", "sum(a)", "sum(length(b))").first() == (5998, 5998, 0, 2999 * 901)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_statement_rows_report_where_reading_stopped():
    with pytest.raises(DumpError, match="byte 30"):
        list(statement_rows(b"INSERT INTO `t` VALUES (1,'a',?)", ["a", "b", "c"]))
