"""Keep the history current while the change log arrives as a stream.

The log lands as files, or as folders of files, each moved into the landing folder whole. A
folder named ``arrival=<n>`` is one arrival; other rows arrive under their load batch. Every
micro-batch (``foreachBatch``):

1. keeps the rows it received in the *received log*, as one part numbered like the micro-batch,
   so that a micro-batch delivered twice adds nothing;
2. runs one load per arrival, in ascending order, each published atomically; rows that never
   load are published beside the history. A load sees every row received so far, whatever its load
   batch, so rows of batches already loaded take part when they come after the mark;
3. optionally replaces a current-only table with the new current rows, atomically.

Progress lives in three places that agree after any stop: the stream checkpoint (files
seen), the received log (micro-batches kept) and the store's markers (arrivals published). On
a restart the stream resumes from its checkpoint and step 2 continues after the last
published arrival. The received log is laid out by day, and a load opens only the days from the
published mark on.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimledger.plans import loads
from dimledger.sources.daily_log import DailyLog
from dimledger.sources.snapshots import SnapshotStore
from dimledger.spec import LOG_SCHEMA, USERS, DimensionSpec


@dataclass(frozen=True)
class HistoryStreamPaths:
    landing: str  # where log batches arrive
    store: str  # the published history
    checkpoint: str  # the stream's own progress
    received: str  # batches received so far
    current: str | None = None  # a current-only table next to the history


ARRIVAL = "arrival"


def by_arrival(spec: DimensionSpec = USERS) -> DimensionSpec:
    """``spec`` with loads numbered by arrival instead of by the log's own batch numbers."""
    return replace(spec, batch=ARRIVAL, batch_type=T.LongType())


def received_log(spark: SparkSession, paths: HistoryStreamPaths, spec: DimensionSpec = USERS) -> DailyLog:
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField(ARRIVAL, T.LongType())])
    return DailyLog(spark, paths.received, by_arrival(spec), schema)


def apply_micro_batch(spark: SparkSession, paths: HistoryStreamPaths, batch: DataFrame, batch_id: int, spec: DimensionSpec = USERS) -> None:
    """Keep and load one micro-batch of log rows with the column ``landed_in``, their file."""
    named = F.nullif(F.regexp_extract("landed_in", rf"{ARRIVAL}=(\d+)", 1), F.lit("")).cast("long")
    number = F.lit(batch_id << 32) + F.coalesce(named, F.col(spec.batch), F.lit(0))
    received = received_log(spark, paths, spec)
    received.append(batch.withColumn(ARRIVAL, number), number=batch_id)
    store = SnapshotStore(spark, paths.store, by_arrival(spec))
    head = loads.run_backfill(received.read(), store, keep_late=True)
    if paths.current is not None and head is not None:
        current = SnapshotStore(spark, paths.current, spec)
        latest = current.latest()
        # The current table follows the history's latest load; a replayed micro-batch that
        # published nothing new leaves it as it is.
        if latest is None or latest.load_id != head.load_id:
            current.replace_all(store.read_current(head), latest, head.mark, head.max_id, head.load_id)


def start_history_stream(
    spark: SparkSession,
    paths: HistoryStreamPaths,
    trigger_seconds: float | None = None,
    spec: DimensionSpec = USERS,
) -> StreamingQuery:
    """Start the stream. With ``trigger_seconds`` it runs on a processing-time trigger;
    without, it processes what has arrived and stops (``availableNow``). Stop it with
    ``query.stop()``; a later start with the same paths resumes."""
    files = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(paths.landing)
    source = files.select("*", F.col("_metadata.file_path").alias("landed_in"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_micro_batch(batch.sparkSession, paths, batch, batch_id, spec)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_history(spark: SparkSession, paths: HistoryStreamPaths, spec: DimensionSpec = USERS) -> DataFrame:
    return SnapshotStore(spark, paths.store, spec).read()


def read_late(spark: SparkSession, paths: HistoryStreamPaths, spec: DimensionSpec = USERS) -> DataFrame:
    """Rows that came too late for their load, with the arrival they came in."""
    return SnapshotStore(spark, paths.store, by_arrival(spec)).late_rows()


def read_current(spark: SparkSession, paths: HistoryStreamPaths, spec: DimensionSpec = USERS) -> DataFrame:
    if paths.current is None:
        return SnapshotStore(spark, paths.store, spec).read_current()
    return SnapshotStore(spark, paths.current, spec).read()
