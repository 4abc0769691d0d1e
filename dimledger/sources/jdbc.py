"""Copying tables to and from a relational database over JDBC.

Writes append in batches from every partition. Reads split the table into parallel ranges
of a numeric column (the log id): one small bounds query, then one range per task. Times
are read as timestamps without time zone so values round-trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.spec import LOG_SCHEMA


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``, creating it when absent."""
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_table_by_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "id",
    partitions: int = 8,
    properties: dict | None = None,
    schema: T.StructType = LOG_SCHEMA,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``, cast to ``schema``."""
    props = dict(properties or {})
    bounds = (
        spark.read.option("preferTimestampNTZ", "true")
        .jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props)
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    df = (
        spark.read.option("preferTimestampNTZ", "true")
        .jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props)
    )
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
