"""Seeded generators against brute force, and approximate reports against exact answers."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from folders import data_dir
from dimledger.functions.expressions import CANONICAL_UUID
from dimledger.operators import profiling, synth
from dimledger.sources.tables import TableFolder


def tables(spark, name="sf0.01"):
    return TableFolder(spark, str(data_dir() / name))


def test_sample_rows_matches_brute_force_and_ignores_partitioning(spark):
    log = tables(spark).log()
    ids = [r[0] for r in log.select("id").collect()]

    def h(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:15], 16)

    expected = sorted(sorted(ids, key=lambda i: (h(i), i))[:100])
    got = sorted(r["id"] for r in synth.sample_rows(log, 100, 42).collect())
    again = sorted(r["id"] for r in synth.sample_rows(log.repartition(13), 100, 42).collect())
    assert got == expected == again
    assert synth.sample_rows(log.limit(0), 100, 42).count() == 0
    assert synth.sample_rows(log.limit(7), 100, 42).count() == 7


def test_mutate_records_keeps_key_and_carried_columns(spark):
    log = tables(spark, "odd").log()
    clock = synth.clock_after(log)
    rev = synth.mutate_records(log, 100, 7, clock)
    bases = synth.sample_rows(log, 100, 7)
    assert rev.count() == 100
    assert rev.where(F.col("ts_db") != F.lit(clock)).count() == 0
    assert rev.where(F.col("updated_at") != F.col("ts_db")).count() == 0
    # Pair revisions with their bases by position in the sample order.
    b = sorted((tuple(r) for r in bases.select("user_id", "birthday", "created_at").collect()), key=str)
    r = sorted((tuple(x) for x in rev.select("user_id", "birthday", "created_at").collect()), key=str)
    assert b == r
    other = synth.mutate_records(log.repartition(5), 100, 7, clock)
    assert sorted(map(tuple, rev.collect()), key=str) == sorted(map(tuple, other.collect()), key=str)


def test_generate_change_batch_shape(spark):
    log = tables(spark, "sf0.001").log()
    clock = dt.datetime(2027, 1, 1, 0, 0)
    batch = synth.generate_change_batch(log, 50, 3, clock, 61)
    rows = batch.collect()
    assert len(rows) == 50 + 5
    assert {r["load_batch"] for r in rows} == {61}
    assert sum(r["ts_db"] == clock for r in rows) == 50
    assert sum(r["ts_db"] == clock + dt.timedelta(seconds=1) for r in rows) == 5
    assert batch.where(~F.col("user_id").rlike(CANONICAL_UUID)).limit(60).where(F.col("ts_db") == F.lit(clock)).count() == 0
    fresh = synth.generate_records(spark, 1000, 3, clock)
    assert fresh.select("user_id").distinct().count() == 1000
    assert fresh.where((F.col("birthday") < "1980-01-01") | (F.col("birthday") >= "2015-01-01")).count() == 0


def test_approximate_reports_within_bounds(spark):
    log = tables(spark).log()
    exact = {r[0]: r[1] for r in log.groupBy("load_batch").agg(F.count_distinct("user_id")).collect()}
    for r in profiling.approx_distinct_users_per_batch(log).collect():
        assert abs(r["distinct_users"] - exact[r["load_batch"]]) <= 0.05 * exact[r["load_batch"]]

    counts = sorted(r[0] for r in profiling.rows_per_key(log).select("row_count").collect())
    n = len(counts)
    for r in profiling.approx_rows_per_key_quantiles(log).collect():
        lo = counts[max(0, int((r["q"] - 0.01) * n) - 1)]
        hi = counts[min(n - 1, int((r["q"] + 0.01) * n))]
        assert lo <= r["quantile_value"] <= hi

    total = log.count()
    per_key = {r[0]: r[1] for r in profiling.rows_per_key(log).collect()}
    hot = {r["user_id"]: r["rows_est"] for r in profiling.approx_hot_keys(log).collect()}
    assert {k for k, c in per_key.items() if c > 0.01 * total} <= set(hot)
    assert all(per_key[k] >= 0.009 * total and abs(per_key[k] - v) <= 0.001 * total for k, v in hot.items())
