"""Fixed-schema access to the change log, the history and landing records.

Tables are read with their declared schema, never inferred, so a reader of an empty or
partly written folder still gets the right columns and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimledger.sources import fs
from dimledger.spec import HISTORY_SCHEMA, LOG_SCHEMA, PERSON_RECORD_SCHEMA


def read_table(spark: SparkSession, location: str | list[str], schema: T.StructType) -> DataFrame:
    paths = [location] if isinstance(location, str) else list(location)
    return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class TableFolder:
    """A folder holding ``user_changes.parquet``, ``user_history.parquet`` and
    ``person_records.parquet``."""

    spark: SparkSession
    root: str

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def log(self) -> DataFrame:
        return read_table(self.spark, self.location("user_changes"), LOG_SCHEMA)

    def history(self) -> DataFrame:
        return read_table(self.spark, self.location("user_history"), HISTORY_SCHEMA)

    def person_records(self) -> DataFrame:
        return read_table(self.spark, self.location("person_records"), PERSON_RECORD_SCHEMA)


def ensure_table(spark: SparkSession, location: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` at ``location`` unless something is there.

    Returns whether a table already existed. Existing data is never touched.
    """
    if fs.exists(spark, location):
        return True
    spark.createDataFrame([], schema).write.mode("ignore").parquet(location)
    return False


def ensure_tables(spark: SparkSession, log_location: str, history_location: str) -> DataFrame:
    """Make sure the change log and the history exist; one row per table says whether it did."""
    rows = [
        ("user_changes", ensure_table(spark, log_location, LOG_SCHEMA)),
        ("user_history", ensure_table(spark, history_location, HISTORY_SCHEMA)),
    ]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("existed", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
