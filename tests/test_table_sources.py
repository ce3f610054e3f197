"""Database tables are read with the login and partition options given."""

from types import SimpleNamespace
from pairdiff.sources.tables import Database, table_scan


class RecordingReader:
    """Stands in for Spark's reader, so that no database is needed; keeps what it is told."""

    def __init__(self, table):
        self.table, self.source, self.options = table, None, {}

    def format(self, source):
        self.source = source
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.table


def test_database_options_reach_the_reader(spark):
    reader = RecordingReader(spark.range(3).selectExpr("id AS NID", "'x' AS other"))
    # Made-up login for the test.
    options = {"user": "reader", "password": "example", "partitionColumn": "nid", "lowerBound": "0", "upperBound": "900", "numPartitions": "9"}
    got = table_scan(SimpleNamespace(read=reader), "jdbc:mysql://host/guide", "person", ["nid"], options)
    assert got.columns == ["nid"]
    assert reader.source == "jdbc"
    assert reader.options == {"url": "jdbc:mysql://host/guide", "dbtable": "person", **options}
