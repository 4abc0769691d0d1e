"""From raw person records to change-log rows.

Producers land records in numbered batches. A batch may be redelivered (exact copies), and
a faulty producer release may send rows without a required field; such a batch is rejected
whole, because appending part of it would let a load move its mark past the rest. Keys are
cleaned to canonical text (white space, braces and case removed) but otherwise kept, so a
malformed key still loads and shows up in the landing report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.expressions import clean_uuid, is_canonical_uuid
from dimledger.spec import PERSON_RECORD_SCHEMA, USERS, DimensionSpec

LANDING_BATCH = "batch_no"
LANDING_KEY = "record_uuid"
LANDING_COLUMNS = [f.name for f in PERSON_RECORD_SCHEMA.fields]


def conform_records(records: DataFrame, spec: DimensionSpec = USERS, *kept: str) -> DataFrame:
    """Map landing records to the change-log columns (no log id yet), with further columns ``kept``."""
    return records.select(
        clean_uuid(F.col(LANDING_KEY)).alias(spec.key),
        F.col("first_name"),
        F.col("last_name"),
        F.to_date(F.col("birthday")).alias("birthday"),
        F.col("email"),
        F.col("created_at"),
        F.col("updated_at"),
        F.col("ts_db"),
        F.col(LANDING_BATCH).cast("int").alias(spec.batch),
        *kept,
    )


def missing_fields(spec: DimensionSpec = USERS):
    """Names of the required fields that a row lacks, separated by commas."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])


def rejection_reasons(records: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per landing batch, why it is rejected: rows without each required field. NULL if accepted."""
    counts = records.groupBy(LANDING_BATCH).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
    why = F.concat_ws(", ", *[F.when(F.col(c) > 0, F.concat(F.lit(f"{c} missing in "), F.col(c).cast("string"), F.lit(" rows"))) for c in spec.required])
    return counts.select(LANDING_BATCH, F.nullif(why, F.lit("")).alias("reason"))


def _missing_any(spec: DimensionSpec):
    cond = F.lit(False)
    for c in spec.required:
        cond = cond | F.col(c).isNull()
    return cond


def enforce_not_null(records: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per batch and required column: rows with NULL there; a batch with any is not accepted."""
    counts = records.groupBy(LANDING_BATCH).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
    accepted = F.lit(True)
    for c in spec.required:
        accepted = accepted & (F.col(c) == 0)
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in spec.required])
    )
    return counts.select(LANDING_BATCH, per_column.alias("r"), accepted.alias("accepted")).select(
        LANDING_BATCH, "r.column_name", "r.null_rows", "accepted"
    )


def dedupe_person_records(records: DataFrame) -> DataFrame:
    """Distinct landing rows with how many times each was delivered."""
    return records.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def rejected_person_records(records: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Distinct landing rows missing a required field, naming the missing fields."""
    distinct = records.select(*LANDING_COLUMNS).distinct()
    return distinct.where(_missing_any(spec)).select(
        LANDING_BATCH, LANDING_KEY, "first_name", "last_name", "email", missing_fields(spec).alias("missing")
    )


def landing_batch_report(records: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per landing batch: rows, redelivered copies, rows missing fields, malformed keys."""
    per_row = dedupe_person_records(records)
    key = F.col(LANDING_KEY)
    return per_row.groupBy(LANDING_BATCH).agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(_missing_any(spec)).alias("violating_rows"),
        F.count_if(key.isNull()).alias("null_uuids"),
        F.count_if(key.isNotNull() & ~is_canonical_uuid(key)).alias("noncanonical_uuids"),
        (F.count_if(_missing_any(spec)) == 0).alias("accepted"),
    )


def append_order(spec: DimensionSpec = USERS) -> list:
    """A total order of conformed rows in which new log ids are handed out: by batch, time and key,
    then by tracked and carried columns, so that of rows with the same key and time the greatest
    counts as the newest."""
    return [F.col(c).asc_nulls_first() for c in (spec.batch, spec.sequence, spec.key, *spec.tracked, *spec.carried)]
