"""Results don't depend on the session's time zone, nor on clock changes that fall on stored times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pairdiff.functions.literals import literal_columns
from pairdiff.functions.text import text_columns
from pairdiff.jobs.keyed import late_modified_rows
from pairdiff.streaming.keyed import stream_rows_per_hour

# The second and third times are skipped by the clocks of New York and London.
TIMES = ["2026-01-05 10:00:00", "2026-03-08 02:30:00.5", "2026-03-29 01:25:20", "2026-07-01 00:00:00.000001"]


@pytest.fixture(params=["UTC", "America/New_York", "Europe/London"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def times(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "t string")
    return df.select(F.col("t").cast("timestamp_ntz").alias("t"))


def test_text_and_literals_keep_the_stored_clock_time(zoned):
    df = times(zoned)
    full = [(t + ("" if "." in t else ".")).ljust(26, "0") for t in TIMES]
    assert [r[0] for r in df.select(*text_columns(df, ["t"])).collect()] == full
    assert [r[0] for r in literal_columns(df).collect()] == [f"'{t}'" for t in full]


def test_seconds_late_are_clock_seconds(zoned):
    late = late_modified_rows(times(zoned), "t", dt.datetime(2026, 3, 8, 1, 0), ["t"]).orderBy("t")
    expected = [int((dt.datetime.fromisoformat(t) - dt.datetime(2026, 3, 8, 1)).total_seconds()) for t in TIMES[1:]]
    assert [r.seconds_late for r in late.collect()] == expected


def test_hours_are_those_stored(zoned, tmp_path):
    times(zoned).write.parquet(f"{tmp_path}/in")
    stream = zoned.readStream.schema("t timestamp_ntz").parquet(f"{tmp_path}/in")
    got = stream_rows_per_hour(zoned, stream, "t", f"{tmp_path}/out").select(F.col("hour_start").cast("string")).collect()
    assert sorted(r[0] for r in got) == [f"{t[:13]}:00:00" for t in TIMES]
