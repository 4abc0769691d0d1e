"""Ingest landing person records as a stream, batch by batch, surviving restarts.

Files of landing batches are moved into the landing folder whole. Every micro-batch appends its
accepted batches to the change log as the batch job does; records already in the log are skipped,
so a restart or a redelivered micro-batch appends no row twice. Rejected batches go to quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimledger.plans import ingest
from dimledger.spec import PERSON_RECORD_SCHEMA, USERS, DimensionSpec


@dataclass(frozen=True)
class IngestStreamPaths:
    landing: str
    log: str
    checkpoint: str
    quarantine: str | None = None


def start_ingest_stream(
    spark: SparkSession, paths: IngestStreamPaths, trigger_seconds: float | None = None, spec: DimensionSpec = USERS
) -> StreamingQuery:
    """Start ingesting; ``availableNow`` when no trigger interval is given."""
    ingest.landed_log(spark, paths.log, spec).create()
    source = spark.readStream.schema(PERSON_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(paths.landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.append_landing(batch.sparkSession, batch, paths.log, paths.quarantine, dedupe=True, spec=spec)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
