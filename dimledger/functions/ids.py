"""Dense, ordered surrogate keys without funnelling rows through one task.

A global ``row_number() OVER (ORDER BY ...)`` puts every row in a single partition. Instead
the rows are range-partitioned on the order, sorted within partitions and materialised once
(range bounds are sampled, so the layout must be fixed before it is counted). Each
partition's size is then counted, and a row's number is its partition's offset plus its
position inside the partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.session import cut_lineage


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    start: int | Column,
    name: str = "id",
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... following ``order``, which must be a total order."""
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    laid_out = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    laid_out = cut_lineage(laid_out)
    counts = sorted((r["_part"], r["count"]) for r in laid_out.groupBy("_part").count().collect())
    offsets: dict[int, int] = {}
    running = 0
    for part, cnt in counts:
        offsets[part] = running
        running += cnt
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    local_pos = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    offset = F.coalesce(offset_map[F.col("_part")], F.lit(0)) if offset_map is not None else F.lit(0)
    return laid_out.withColumn(name, (start_col + offset + local_pos + 1).cast("bigint")).drop("_part", "_pos")
