"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.shared import stored


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node around. With ``larger``, each node moves its greater
    neighbours; otherwise its smaller ones and itself."""
    if larger:
        sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges
    least = sides.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = sides.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(least.select("u", F.col("low").alias("v")))
    return moved.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (u, v): the least node it is connected with.

    Every round keeps the components as they are and pulls them closer to stars, so the number
    of rounds grows with the logarithm of their size.
    """
    u, v = F.greatest("u", "v"), F.least("u", "v")
    now = stored(edges.select(u.alias("u"), v.alias("v")).where("u <> v").distinct(), "links")
    state = None
    while True:
        now = stored(_contract(_contract(now, larger=True), larger=False), "links")
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if seen == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = seen
