"""The stream loads whatever arrives: parts of a batch, earlier batches, folders, repeats."""

import datetime as dt

from dimledger.spec import LOG_SCHEMA
from dimledger.streaming.history_stream import HistoryStreamPaths, apply_micro_batch, read_history, read_late, start_history_stream


def rows(spark, *items):
    """Made-up log rows of (id, user, first name, hour, load batch)."""
    made = [(i, u, n, "Roe", None, f"{u}@example.test", None, None, None if h is None else dt.datetime(2026, 7, 1, h), b) for i, u, n, h, b in items]
    return spark.createDataFrame(made, LOG_SCHEMA)


def paths(tmp_path):
    return HistoryStreamPaths(*(str(tmp_path / n) for n in ("landing", "store", "checkpoint", "received")))


def run(spark, where):
    start_history_stream(spark, where).awaitTermination()
    return sorted((r["user_id"], r["first_name"], r["is_actual"]) for r in read_history(spark, where).collect())


def test_parts_and_earlier_batches_load_and_late_rows_are_kept(spark, tmp_path):
    where = paths(tmp_path)
    rows(spark, (1, "a", "Ann", 1, 5), (2, "b", "Bob", 2, 6)).repartition(2).write.parquet(f"{where.landing}/arrival=1")
    assert run(spark, where) == [("a", "Ann", True), ("b", "Bob", True)]
    # The second part of batch 6, a row of the earlier batch 5, one without a batch, one too old.
    more = rows(spark, (3, "c", "Cid", 3, 6), (4, "a", "Anna", 4, 5), (5, "d", "Dot", 5, None), (6, "e", "Eve", 1, 6))
    more.repartition(3).write.parquet(f"{where.landing}/arrival=2")
    assert run(spark, where) == [("a", "Ann", False), ("a", "Anna", True), ("b", "Bob", True), ("c", "Cid", True), ("d", "Dot", True)]
    late = read_late(spark, where).collect()
    assert [(r["id"], r["reason"]) for r in late] == [(6, "not_after_mark")]


def test_a_micro_batch_delivered_twice_changes_nothing(spark, tmp_path):
    where = paths(tmp_path)
    from pyspark.sql import functions as F

    batch = rows(spark, (1, "a", "Ann", 1, 1)).withColumn("landed_in", F.lit("x.parquet"))
    for _ in range(2):
        apply_micro_batch(spark, where, batch, 0)
        assert read_history(spark, where).count() == 1
