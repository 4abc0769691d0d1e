"""Appending landing batches to the change log, each batch all or nothing.

A record is known by a digest of all its columns, which the log keeps beside its rows. Only copies
of a record that the log does not have yet are appended, so a batch may come in several parts, be
delivered again, or be half done when a job stops: every record still arrives once. Nothing of a
batch in which a record lacks a required field is appended; all its records go to quarantine with
the reason, as does whatever comes for that batch later.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.functions.ids import number_rows
from dimledger.operators import ingest as ops
from dimledger.plans import loads
from dimledger.session import cut_lineage
from dimledger.sources.daily_log import DailyLog
from dimledger.sources.snapshots import Commit, SnapshotStore
from dimledger.spec import LOG_SCHEMA, PERSON_RECORD_SCHEMA, USERS, DimensionSpec

RECORD = "record_digest"
_LANDED_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField(RECORD, T.StringType())])
QUARANTINE_SCHEMA = T.StructType([*PERSON_RECORD_SCHEMA.fields, T.StructField("missing", T.StringType()), T.StructField("reason", T.StringType()), T.StructField(RECORD, T.StringType())])
#: Quarantined records are kept like a log: by day of their writer's clock, in whole parts.
_QUARANTINE = replace(USERS, log_id=ops.LANDING_BATCH)


def landed_log(spark: SparkSession, location: str, spec: DimensionSpec = USERS) -> DailyLog:
    """The change log at ``location``, as landing batches are appended to it."""
    return DailyLog(spark, location, spec, _LANDED_SCHEMA)


def quarantine(spark: SparkSession, location: str) -> DailyLog:
    return DailyLog(spark, location, _QUARANTINE, QUARANTINE_SCHEMA)


def _not_there_yet(records: DataFrame, batch: str, held: DataFrame, held_batch: str) -> DataFrame:
    """Copies of ``records`` (with ``copies``) beyond those that ``held`` has of the same batch."""
    had = held.where(F.col(RECORD).isNotNull()).groupBy(F.col(held_batch).alias("_b"), F.col(RECORD).alias("_r")).agg(F.count(F.lit(1)).alias("_had"))
    same = F.col(batch).eqNullSafe(F.col("_b")) & (F.col(RECORD) == F.col("_r"))
    left = records.join(had, same, "left").withColumn("_more", F.col("copies") - F.coalesce("_had", F.lit(0)))
    return left.where("_more > 0").withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_more")))).select(*records.columns)


def append_landing(
    spark: SparkSession,
    records: DataFrame,
    log_location: str,
    quarantine_location: str | None = None,
    dedupe: bool = True,
    spec: DimensionSpec = USERS,
) -> DataFrame:
    """Append the accepted landing batches of ``records`` to the log; return the rows appended
    by this call. With ``dedupe`` identical landing rows count once."""
    log = landed_log(spark, log_location, spec)
    log.create()
    batch = ops.LANDING_BATCH
    digest = F.sha2(F.to_json(F.struct(*ops.LANDING_COLUMNS), {"ignoreNullFields": "false"}), 256)
    rows = ops.dedupe_person_records(records).withColumn(RECORD, digest)
    rows = rows.withColumn("copies", F.lit(1).cast("long")) if dedupe else rows
    checked = cut_lineage(rows.join(ops.rejection_reasons(records, spec).withColumnRenamed(batch, "_of"), F.col(batch).eqNullSafe(F.col("_of")), "left").drop("_of"))
    if quarantine_location is not None:
        aside = quarantine(spark, quarantine_location)
        known = aside.read().select(F.col(batch).alias("_k"), F.col("reason").alias("_why")).groupBy("_k").agg(F.min("_why").alias("_why"))
        checked = checked.join(known, F.col(batch).eqNullSafe(F.col("_k")), "left").withColumn("reason", F.coalesce("reason", "_why")).drop("_k", "_why")
        rejected = _not_there_yet(checked.where("reason is not null").withColumn("missing", ops.missing_fields(spec)), batch, aside.read(), batch)
        if not rejected.isEmpty():
            aside.append(rejected)
    new = _not_there_yet(checked.where("reason is null").drop("reason"), batch, log.read(), spec.batch)
    numbered = number_rows(ops.conform_records(new, spec, RECORD), ops.append_order(spec), log.greatest_id(), spec.log_id)
    added = [] if numbered.isEmpty() else log.append(numbered, by=spec.batch, arrange=False)
    return log.read(parts=added).select(*LOG_SCHEMA.names)


def read_log(spark: SparkSession, location: str, spec: DimensionSpec = USERS) -> DataFrame:
    """The log's rows with the log's own columns."""
    return landed_log(spark, location, spec).read().select(*LOG_SCHEMA.names)


def land_and_load(
    spark: SparkSession, records: DataFrame, log_location: str, store: SnapshotStore, quarantine_location: str | None = None
) -> Commit | None:
    """New person records all the way into the history: append the accepted batches to the log,
    then run one load per batch that the history lacks.

    Both steps find out for themselves what is left to do, from the log and from the store. So a
    run that was stopped anywhere is completed by running it again.
    """
    append_landing(spark, records, log_location, quarantine_location, spec=store.spec)
    return loads.run_backfill(landed_log(spark, log_location, store.spec).read(), store)
