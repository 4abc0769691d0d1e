"""Reading the change log for a load: the mark, the rows after it, and the newest per key.

The mark W is the greatest sequence value in the history. Only log rows strictly after it
are loaded, so rows that arrive late (at or before W) or without a timestamp never load,
even for keys the history has never seen. Among the rows after W, each key keeps only its
newest row; all NULL keys form one group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.expressions import ntz
from dimledger.spec import USERS, DimensionSpec


def high_water_mark(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """One row, ``mark``: the greatest sequence value of the history, current and closed rows
    alike, or the floor when there is none."""
    return history.agg(F.coalesce(F.max(spec.sequence), ntz(spec.floor)).alias("mark"))


def mark_value(history: DataFrame, spec: DimensionSpec = USERS) -> _dt.datetime:
    """The mark as a Python value: one aggregate row reaches the driver."""
    return high_water_mark(history, spec).first()["mark"]


def _mark_column(mark: Column | DataFrame | _dt.datetime | str) -> Column:
    if isinstance(mark, DataFrame):
        return mark.scalar()
    if isinstance(mark, Column):
        return mark
    return ntz(mark)


def incremental_scan(
    log: DataFrame, mark: Column | DataFrame | _dt.datetime | str, spec: DimensionSpec = USERS
) -> DataFrame:
    """Log rows with a sequence value strictly after ``mark``; NULL sequence values never pass."""
    return log.where(F.col(spec.sequence) > _mark_column(mark))


def newest_per_group(rows: DataFrame, group: list[str], spec: DimensionSpec = USERS, keep_rank: bool = False) -> DataFrame:
    """The newest row of each group: greatest sequence value, ties to the greatest log id.

    Written as ``row_number() = 1`` so Catalyst plans a partial ``WindowGroupLimit`` that trims
    each hot group to one row per input partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(spec.sequence).desc(), F.col(spec.log_id).desc())
    ranked = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return ranked if keep_rank else ranked.drop("rn")


def latest_per_key(log: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Newest log row per key over the whole log; rows without a sequence value are ignored."""
    return newest_per_group(log.where(F.col(spec.sequence).isNotNull()), [spec.key], spec)


def stage_latest(log: DataFrame, mark: Column | DataFrame | _dt.datetime | str, spec: DimensionSpec = USERS) -> DataFrame:
    """The staged delta: per key, the newest log row after the mark, with ``rn`` = 1.

    The result drops the log serial and batch number, as a version does not keep them.
    """
    staged = newest_per_group(incremental_scan(log, mark, spec), [spec.key], spec, keep_rank=True)
    return staged.select(*spec.payload, F.col("rn").cast("int").alias("rn"))


def load_counts(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Row counts that choose the load branch: skip, full load or merge."""
    s = staged.agg(F.count(F.lit(1)).alias("staged_rows"))
    d = history.agg(F.count(F.lit(1)).alias("dim_rows"))
    both = s.select(F.col("staged_rows"), d.scalar().alias("dim_rows"))
    return both.select(
        "staged_rows",
        "dim_rows",
        F.when(F.col("staged_rows") == 0, "skip")
        .when(F.col("dim_rows") == 0, "full_load")
        .otherwise("merge")
        .alias("load_mode"),
    )
