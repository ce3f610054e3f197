"""The broadcast-guide database: its tables, keys and the two copies.

The export (``<entity>_new``) is the source of truth; the live database
(``<entity>_live``) is the target a sync brings in line with it.  Entities
are processed in the order listed, which is also the order of their
sections in a sync script.

Jobs take the place of both copies: one location that holds them under their
suffixed names, or :class:`Copies` where each is a database of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pairdiff.sources.staging import qualified
from pairdiff.sources.tables import Database, read_table

SOURCE_SUFFIX = "_new"
TARGET_SUFFIX = "_live"
TARGET_DATABASE = "guide_live"

# Time the export was taken; rows modified later may be inconsistent.
EXPORT_TIME = datetime(2026, 12, 20, 2, 0, 0)
# Default cut-off of an incremental sync.
LAST_SYNC_TIME = datetime(2026, 12, 1, 0, 0, 0)


@dataclass(frozen=True)
class Entity:
    name: str
    keys: tuple[str, ...]

    @property
    def source_table(self) -> str:
        return self.name + SOURCE_SUFFIX

    @property
    def target_table(self) -> str:
        return self.name + TARGET_SUFFIX


PERSON = Entity("person", ("nid",))
CHANNEL = Entity("channel", ("nid",))
SCHEDULE = Entity("schedule", ("nscheduleid",))
SCHEDULE_PERSON = Entity("schedule_person", ("nscheduleid", "npersonid", "ntype"))
PROGRAMME_KEYWORD = Entity("programme_keyword", ("nprogrammeid", "nkeywordid"))

ENTITIES: tuple[Entity, ...] = (PERSON, CHANNEL, SCHEDULE, SCHEDULE_PERSON, PROGRAMME_KEYWORD)

# Columns of channel that may hold nulls, in schema order; the XOR checksum
# appends one null flag per column in this order.
CHANNEL_NULLABLE = (
    "ncategoryid",
    "strdescription",
    "stremail",
    "strimagepath",
    "strpostaladdress",
    "strtelephone",
    "strwebsiteurl",
    "norderingno",
    "ncountryid",
    "strcountryname",
    "strshortcountryname",
    "strwatchliveurl",
)
# Nullable columns of schedule used by the chunked XOR checksum.
SCHEDULE_NULLABLE = ("nprogrammeid", "strdescription", "dtstart", "dtend")


def entity(name: str) -> Entity:
    for e in ENTITIES:
        if e.name == name:
            return e
    raise KeyError(name)


@dataclass(frozen=True)
class Copies:
    """The export and the live copy in databases of their own, where tables have no suffix."""

    source: str | Database
    target: str | Database


def source_place(data_dir: str | Copies, e: Entity) -> tuple[str | Database, str]:
    """Location and name of the export's table."""
    return (data_dir.source, e.name) if isinstance(data_dir, Copies) else (data_dir, e.source_table)


def target_place(data_dir: str | Copies, e: Entity) -> tuple[str | Database, str]:
    """Location and name of the live table."""
    return (data_dir.target, e.name) if isinstance(data_dir, Copies) else (data_dir, e.target_table)


def source(spark: SparkSession, data_dir: str | Copies, e: Entity) -> DataFrame:
    return read_table(spark, *source_place(data_dir, e))


def target(spark: SparkSession, data_dir: str | Copies, e: Entity) -> DataFrame:
    return read_table(spark, *target_place(data_dir, e))


def place_name(spark: SparkSession, data_dir: str | Copies | Database) -> str:
    """What names the place of the copies in every run; options such as a login aren't part of it."""
    if isinstance(data_dir, Copies):
        return f"{place_name(spark, data_dir.source)} {place_name(spark, data_dir.target)}"
    if isinstance(data_dir, Database):
        data_dir = data_dir.location
    return data_dir if data_dir.startswith(("jdbc:", "catalog:")) else qualified(spark, data_dir)


def pair(spark: SparkSession, data_dir: str | Copies, e: Entity) -> tuple[DataFrame, DataFrame]:
    return source(spark, data_dir, e), target(spark, data_dir, e)


def all_tables() -> list[str]:
    out = []
    for e in ENTITIES:
        out += [e.source_table, e.target_table]
    return out
