"""The history with every change at its own time.

Loads take rows in the order they arrive: a row at or before the mark never loads, and of several
rows of a key in one load only the newest does. This module puts all rows of the log and the
history of a key on one time line instead, so late rows and skipped changes get their versions.
Versions that the history already had keep their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.expressions import ntz
from dimledger.functions.ids import number_rows
from dimledger.functions.windows import previous_row
from dimledger.operators.history import closed_keys
from dimledger.operators.merge import max_version_id, version_order
from dimledger.session import cut_lineage
from dimledger.spec import USERS, DimensionSpec


def history_in_event_time(log: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Merge ``log`` and ``history`` by the time of each row.

    Of several rows of a key at one time the log's greatest id counts, else the history's. A row
    opens a version if it is its key's first or differs from the one before it in a tracked
    column; a row without a key always does, and stays open. Keys whose versions were all closed
    by hand stay as they are, as do versions without a time. New ids follow the history's greatest
    one by start, then key.
    """
    key, seq = spec.key, spec.sequence
    by_hand = closed_keys(history, spec)
    untouched = history.where(F.col(seq).isNull()).unionByName(history.where(F.col(seq).isNotNull()).join(by_hand, key, "left_semi").select(*history.columns))

    image = F.struct(*[c for c in spec.payload if c not in (key, seq)])

    def images(rows: DataFrame, in_log: bool, number: str, current: Column) -> DataFrame:
        rank = F.struct(F.lit(in_log).alias("in_log"), F.col(number).alias("number"), current.alias("current"))
        return rows.select(key, seq, image.alias("image"), rank.alias("rank"))

    is_current = F.coalesce(F.col(spec.current) == F.lit(True), F.lit(False))
    both = images(log.where(F.col(seq).isNotNull()), True, spec.log_id, F.lit(False)).union(images(history, False, spec.version_id, is_current))
    # The rows of a key and day meet once, and all steps up to the versions find them there. Versions
    # without a time only tell whether their key is open; they have a day before all others.
    both = both.withColumn("_day", F.coalesce(F.to_date(seq), F.lit("0001-01-01").cast("date"))).repartition(key, "_day")
    in_history = ~F.col("rank.in_log")
    counting = both.groupBy(key, "_day", seq).agg(
        F.max_by("image", "rank").alias("image"), F.max(F.when(in_history, F.col("rank.number"))).alias("kept_id"),
        F.max(in_history).alias("_known"), F.max("rank.current").alias("_open"),
    )
    counting = counting.select(key, "_day", seq, "image.*", "kept_id", "_known", "_open", F.when(F.col(seq).isNotNull(), True).alias("_there"))

    compared = previous_row(counting, key, [seq], [*spec.tracked, "_there"], bucket=F.col("_day"), flags=["_known", "_open"])
    compared = compared.where(F.col(seq).isNotNull() & (F.col(key).isNull() | ~F.col("_known") | F.col("_open")))
    changed = F.col(key).isNull() | F.col("prev__there").isNull()
    for c in spec.tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    opened = compared.where(changed).select(*spec.payload, "_day", "kept_id")
    ends = previous_row(opened, key, [seq], [seq], prefix="next_", bucket=F.col("_day"), reverse=True)
    end = F.when(F.col(key).isNotNull(), F.col(f"next_{seq}")).otherwise(ntz(None))
    versions = cut_lineage(ends.select(*spec.payload, "kept_id", F.col(seq).alias(spec.valid_from), end.alias(spec.valid_to), end.isNull().alias(spec.current)))
    kept = versions.where("kept_id is not null").withColumn(spec.version_id, F.col("kept_id"))
    new = number_rows(versions.where("kept_id is null"), version_order(spec), max_version_id(history, spec), spec.version_id)
    columns = spec.history_columns
    return untouched.select(*columns).unionByName(kept.select(*columns)).unionByName(new.select(*columns))
