"""Following a published history load by load.

Each load's marker names the folders with the versions that the load opened or closed, so the
history and its feed appear in the same step. A delivery writes what was published since the last
one as a new folder, moved into place whole and named for the last version in it: a delivery that
is stopped or repeated adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.sources import fs
from dimledger.sources.snapshots import CLOSED_IN, OPENED_IN, Commit, SnapshotStore
from dimledger.spec import HISTORY_SCHEMA, DimensionSpec

_UP_TO = "up_to="


def feed_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([T.StructField(spec.batch, spec.batch_type), T.StructField("action", T.StringType()), *HISTORY_SCHEMA.fields])


def changes(store: SnapshotStore, commits: list[Commit]) -> DataFrame:
    """Every version that the loads of ``commits`` opened or closed, as it stood right after: one
    row per load and version, with the load's batch and 'open' or 'close'."""
    spec = store.spec
    together: dict[tuple, dict[int, int]] = {}
    for c in commits:
        if c.changes:
            together.setdefault(tuple(c.changes["paths"]), {})[c.changes["load"]] = c.batch
    out = store.spark.createDataFrame([], feed_schema(spec))
    for paths, batches in together.items():
        loads = store.spark.createDataFrame(list(batches.items()), T.StructType([T.StructField("_load", T.IntegerType()), T.StructField(spec.batch, spec.batch_type)]))
        rows = store.read_loaded(list(paths))
        steps = F.array(F.struct(F.col(OPENED_IN).alias("load"), F.lit("open").alias("action")), F.struct(F.col(CLOSED_IN).alias("load"), F.lit("close").alias("action")))
        rows = rows.select(*spec.history_columns, F.explode(steps).alias("_step")).withColumn("_load", F.col("_step.load")).join(F.broadcast(loads), "_load")
        opened = F.col("_step.action") == "open"
        at_load = {spec.valid_to: F.when(~opened, F.col(spec.valid_to)), spec.current: opened}
        out = out.unionByName(rows.select(spec.batch, "_step.action", *[at_load.get(c, F.col(c)).alias(c) for c in spec.history_columns]))
    return out


def deliver(store: SnapshotStore, location: str) -> int:
    """Add to the feed at ``location`` what was published since the last delivery; returns how
    many versions that were. A copy starts from the store's first version."""
    spark, root = store.spark, location.rstrip("/")
    given = [int(n[len(_UP_TO) :]) for n in fs.list_names(spark, root) if n.startswith(_UP_TO)]
    commits = store.commits(after=max(given, default=0))
    if any(c.rebuilt for c in commits):
        raise RuntimeError("the history was rebuilt since the last delivery: take a new copy and a new feed")
    if not commits:
        return 0
    aside = f"{root}/.pending-{uuid.uuid4().hex}"
    fs.mkdirs(spark, root)
    changes(store, commits).write.parquet(aside)
    if not fs.rename_new(spark, aside, f"{root}/{_UP_TO}{commits[-1].version:08d}"):
        fs.delete_own(spark, aside)
        return 0
    return len(commits)


def read_feed(store: SnapshotStore, location: str) -> DataFrame:
    schema, root = feed_schema(store.spec), location.rstrip("/")
    paths = [f"{root}/{n}" for n in fs.list_names(store.spark, root) if n.startswith(_UP_TO)]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def follow(copy: DataFrame, feed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``copy`` of a history brought up to date: each version as the feed last shows it."""
    last = Window.partitionBy(spec.version_id).orderBy(F.col(spec.batch).desc())
    newest = feed.withColumn("_n", F.row_number().over(last)).where("_n = 1").select(*spec.history_columns)
    return copy.join(newest.select(spec.version_id), spec.version_id, "left_anti").select(*spec.history_columns).unionByName(newest)
