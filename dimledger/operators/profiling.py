"""Reports on the change log: batch health, duplicates, ties, skew and late arrivals.

These answer the questions an operator of the load asks before and after a run: did a
batch arrive whole, which rows will never load, which keys are hot enough to matter for
partitioning, and which revisions change nothing that the history tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.windows import previous_row
from dimledger.spec import USERS, DimensionSpec


def batch_manifest(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per load batch: rows, missing keys and timestamps, time and id ranges."""
    return log.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(spec.key).isNull()).alias("null_user_ids"),
        F.count_if(F.col(spec.sequence).isNull()).alias("null_ts"),
        F.min(spec.sequence).alias("min_ts"),
        F.max(spec.sequence).alias("max_ts"),
        F.min(spec.log_id).alias("min_id"),
        F.max(spec.log_id).alias("max_id"),
    )


def duplicate_log_rows(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Groups of two or more log rows equal in every column but the log id and batch."""
    return (
        log.groupBy(*spec.payload)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(spec.log_id).alias("first_id"),
            F.max(spec.log_id).alias("last_id"),
        )
        .where(F.col("copies") >= 2)
        .select(spec.key, spec.sequence, "copies", "first_id", "last_id")
    )


def conflicting_ties(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Keys with several different tracked values at one instant; only the id decides."""
    rows = log.where(F.col(spec.key).isNotNull() & F.col(spec.sequence).isNotNull())
    return (
        rows.groupBy(spec.key, spec.sequence)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*spec.tracked)).alias("variants"),
            F.max(spec.log_id).alias("winner_id"),
        )
        .where(F.col("variants") >= 2)
    )


def rows_per_key(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Row count per non-NULL key; partial aggregation absorbs hot keys map-side."""
    return log.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("row_count"))


def hot_keys_top_k(log: DataFrame, k: int = 10, spec: DimensionSpec = USERS) -> DataFrame:
    """The k keys with the most rows, ties by key, with their share of all rows."""
    total = log.agg(F.count(F.lit(1)).alias("n"))
    top = rows_per_key(log, spec).orderBy(F.col("row_count").desc(), F.col(spec.key).asc()).limit(k)
    ranked = top.withColumn(
        "key_rank", F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col(spec.key).asc())).cast("int")
    )
    return ranked.select(
        "key_rank", spec.key, "row_count", (F.col("row_count") / total.scalar()).cast("double").alias("share")
    )


def approx_hot_keys(log: DataFrame, share: float = 0.01, spec: DimensionSpec = USERS) -> DataFrame:
    """Keys holding more than ``share`` of all rows. Counts come from a map-side combined
    aggregate, so they are exact; the threshold is applied against the total row count."""
    total = log.agg(F.count(F.lit(1)).alias("n"))
    return (
        rows_per_key(log, spec)
        .where(F.col("row_count") > F.lit(share) * total.scalar())
        .select(spec.key, F.col("row_count").cast("double").alias("rows_est"))
    )


def approx_rows_per_key_quantiles(
    log: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), spec: DimensionSpec = USERS
) -> DataFrame:
    """Approximate quantiles of rows per key (rank error about 1/10,000 of the keys)."""
    qs = list(quantiles)
    per_key = rows_per_key(log, spec)
    approx = per_key.agg(F.percentile_approx("row_count", qs, 10000).alias("v"))
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("v"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("double").alias("quantile_value"))


def approx_distinct_users_per_batch(log: DataFrame, rsd: float = 0.01, spec: DimensionSpec = USERS) -> DataFrame:
    """Estimated distinct non-NULL keys per batch (HyperLogLog++, relative error ``rsd``)."""
    return log.groupBy(spec.batch).agg(F.approx_count_distinct(spec.key, rsd).cast("double").alias("distinct_users"))


def late_arrivals_per_batch(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per batch, rows older than something an earlier batch delivered, and rows without time."""
    per_batch = log.groupBy(spec.batch).agg(F.max(spec.sequence).alias("_bmax"))
    w = Window.orderBy(spec.batch).rowsBetween(Window.unboundedPreceding, -1)
    # One row per batch: a low-cardinality table, windowed in one task.
    prior = per_batch.withColumn("prior_max", F.max("_bmax").over(w)).select(spec.batch, "prior_max")
    joined = log.join(F.broadcast(prior), spec.batch)
    return joined.groupBy(spec.batch).agg(
        F.first("prior_max").alias("prior_max"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(spec.sequence) <= F.col("prior_max")).alias("late_rows"),
        F.count_if(F.col(spec.sequence).isNull()).alias("null_ts"),
    )


def _with_previous(log: DataFrame, spec: DimensionSpec, values: list[str]) -> DataFrame:
    rows = log.where(F.col(spec.key).isNotNull() & F.col(spec.sequence).isNotNull())
    return previous_row(rows, spec.key, [spec.sequence, spec.log_id], values)


def case_only_changes(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Rows whose tracked values differ from the key's previous row only in letter case or
    surrounding white space; a load still opens a version for them."""
    rows = _with_previous(log, spec, [spec.log_id, *spec.tracked])

    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    differs = F.lit(False)
    same_normalised = F.lit(True)
    for c in spec.tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        same_normalised = same_normalised & norm(F.col(c)).eqNullSafe(norm(F.col(f"prev_{c}")))
    return rows.where(F.col(f"prev_{spec.log_id}").isNotNull() & differs & same_normalised).select(
        spec.log_id, spec.key, F.col(f"prev_{spec.log_id}").alias("prev_id")
    )


def carried_only_changes(log: DataFrame, spec: DimensionSpec = USERS, carried: tuple[str, ...] = ("birthday", "created_at")) -> DataFrame:
    """Rows equal to the key's previous row in every tracked column but different in a
    carried one; a load ignores them until the next tracked change."""
    rows = _with_previous(log, spec, [spec.log_id, *spec.tracked, *carried])
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    other = F.lit(False)
    for c in carried:
        other = other | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return rows.where(F.col(f"prev_{spec.log_id}").isNotNull() & same & other).select(
        spec.log_id, spec.key, F.col(f"prev_{spec.log_id}").alias("prev_id")
    )


def log_key_activity(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per key: rows, distinct batches and the time span of its rows."""
    return (
        log.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(spec.batch).alias("batches"),
            F.min(spec.sequence).alias("first_ts"),
            F.max(spec.sequence).alias("last_ts"),
        )
    )


def new_keys_per_batch(log: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per batch, how many keys it is the first to bring that the history has never seen."""
    keys = log.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.min(spec.batch).alias("_first"))
    unseen = keys.join(history.select(spec.key).where(F.col(spec.key).isNotNull()), spec.key, "left_anti")
    counts = unseen.groupBy("_first").agg(F.count(F.lit(1)).alias("new_keys")).withColumnRenamed("_first", spec.batch)
    batches = log.select(spec.batch).distinct()
    return batches.join(counts, spec.batch, "left").select(spec.batch, F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"))


def key_churn_report(log: DataFrame, more_than: int = 3, spec: DimensionSpec = USERS) -> DataFrame:
    """Keys and days with more than ``more_than`` changes of tracked values, to spot automated
    accounts. A row is a change when it differs from its key's row before it, by time, then id."""
    compared = _with_previous(log, spec, [spec.log_id, *spec.tracked])
    change = F.lit(False)
    for c in spec.tracked:
        change = change | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    changed = compared.where(F.col(f"prev_{spec.log_id}").isNotNull() & change)
    return changed.groupBy(spec.key, F.to_date(spec.sequence).alias("on_date")).agg(F.count(F.lit(1)).alias("changes")).where(F.col("changes") > more_than)
