"""Ordered per-key windows that survive a hot key.

A window partitioned by the business key sends every row of a key to one task. When one
key holds a large share of all rows (a load-test account, a bot), that task holds it all.
These helpers split each key's rows into time buckets (calendar days of the order column),
run the window inside each ``(key, bucket)``, and then fix each bucket's first row from a
small per-bucket summary: one row per key and bucket, windowed per key. A hot key is then
spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])


def previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    bucket: Column | None = None,
    reverse: bool = False,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the value in the row before this one
    in the key's ``order`` (ascending; with ``reverse`` the row after it). ``order`` must be
    a total order within a key; the first row gets NULLs.

    ``bucket`` (default: the date of the first order column) must never decrease along the
    order; rows in the same bucket are windowed together. Each of ``flags`` becomes true in all
    rows of a key if it is true in any; without a key it becomes NULL.
    """
    bucket = bucket if bucket is not None else F.to_date(F.col(order[0]))
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    o = _order_struct(order)
    staged = df.withColumn("_bkt", bucket).withColumn("_ord", o).withColumn("_vals", packed)
    if reverse:
        w = Window.partitionBy(key, "_bkt").orderBy(F.col("_ord").desc())
    else:
        w = Window.partitionBy(key, "_bkt").orderBy(F.col("_ord").asc())
    staged = staged.withColumn("_in_bucket", F.lag("_vals").over(w)).withColumn("_first_in_bucket", F.row_number().over(w) == 1)

    # Per key and bucket: the row that the next bucket's first row follows.
    edge = F.max_by(F.col("_vals"), F.col("_ord")) if not reverse else F.min_by(F.col("_vals"), F.col("_ord"))
    per_bucket = staged.groupBy(key, "_bkt").agg(edge.alias("_edge"), *[F.max(f).alias(f) for f in flags])
    wb = Window.partitionBy(key).orderBy(F.col("_bkt").desc() if reverse else F.col("_bkt").asc())
    anywhere = [F.max(f).over(Window.partitionBy(key)).alias(f) for f in flags]
    carry = per_bucket.select(key, "_bkt", F.lag("_edge").over(wb).alias("_carry"), *anywhere)

    joined = staged.drop(*flags).join(carry, [key, "_bkt"], "left")
    prev = F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col("_in_bucket"))
    out = joined.withColumn("_prev", prev)
    for v in values:
        out = out.withColumn(prefix + v, F.col("_prev").getField(v))
    return out.drop("_bkt", "_ord", "_vals", "_in_bucket", "_first_in_bucket", "_carry", "_prev")
