"""Withdrawn batches, feeds, erasure, late rows and stopped jobs on published histories."""

import re

import pyarrow.parquet as pq
import pytest

from scenario import ROWS, log_rows, new_store, rows_of, versions
from dimledger.operators import event_time
from dimledger.operators.replay import replay
from dimledger.plans import feed, ingest, loads
from dimledger.session import scratch_location
from dimledger.sources import fs
from dimledger.sources.daily_log import DailyLog
from dimledger.spec import HISTORY_SCHEMA, PERSON_RECORD_SCHEMA


def loaded(spark, name, rows=ROWS):
    log, store = log_rows(spark, *rows), new_store(spark, name)
    loads.run_backfill(log, store, keep_late=True)
    return log, store


def test_withdrawn_batch_leaves_no_trace_and_never_returns(spark):
    log, store = loaded(spark, "withdraw")
    loads.withdraw_batch(log, store, 2)
    # Without batch 2 row 6 is in time, and ids close up.
    want = [
        (1, "a", "Ann", 1, None, True), (2, "b", "Bob", 2, 35, False), (3, None, "Nia", 3, None, True),
        (4, "b", "Bo", 35, None, True), (5, "c", "Cy", 60, None, True), (6, "e", "Eve", 61, None, True),
    ]
    assert versions(store.read()) == want
    assert rows_of(store.read()) == rows_of(replay(log.where("load_batch <> 2"), spark.createDataFrame([], HISTORY_SCHEMA)).history)
    version = store.latest().version
    loads.withdraw_batch(log, store, 2)
    loads.run_backfill(log, store)
    assert store.latest().version == version
    # A second withdrawal, and later batches, still leave out the first.
    loads.withdraw_batch(log, store, 3)
    more = log.unionByName(log_rows(spark, (11, "e", "Eva", 70, 5), (12, "c", "Bad", 71, 2)))
    loads.run_backfill(more, store)
    assert rows_of(store.read()) == rows_of(replay(more.where("load_batch not in (2, 3)"), spark.createDataFrame([], HISTORY_SCHEMA)).history)
    assert store.latest().counts["current_keys"] == 4


def test_feed_leaves_versions_where_they_lie(spark):
    """The few loads are sent to the versions; the versions don't move to meet them."""
    _, store = loaded(spark, "feed-plan")
    assert "Exchange hashpartitioning" not in feed.changes(store, store.commits())._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_day_meet_once_on_the_time_line(spark, monkeypatch):
    """They move to their user and day, and not once more to their time."""
    plans = []

    def run(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return df

    monkeypatch.setattr(event_time, "cut_lineage", run)
    event_time.history_in_event_time(log_rows(spark, *ROWS), spark.createDataFrame([], HISTORY_SCHEMA))
    assert not re.search(r"Exchange hashpartitioning\(user_id#\d+, ts_db#\d+", plans[0])


def test_logs_and_histories_are_stored_small(spark):
    log = DailyLog(spark, scratch_location(spark, "small-log"))
    log.append(log_rows(spark, *ROWS))
    _, store = loaded(spark, "small")
    for table in (log.read(), store.read(), store.late_rows()):
        files = [pq.ParquetFile(f.removeprefix("file://")) for f in table.inputFiles()]
        groups = [f.metadata.row_group(n) for f in files for n in range(f.metadata.num_row_groups)]
        assert {g.column(0).compression for g in groups} == {"ZSTD"}


def test_feed_brings_a_copy_up_to_date_once(spark):
    log, store = log_rows(spark, *ROWS), new_store(spark, "feed")
    loads.start_store(store, replay(log.where("load_batch = 1"), spark.createDataFrame([], HISTORY_SCHEMA)).history)
    copy, place = store.read(store.latest()), scratch_location(spark, "fed")
    loads.run_backfill(log.where("load_batch <= 2"), store)
    assert feed.deliver(store, place) > 0
    assert feed.deliver(store, place) == 0
    loads.run_backfill(log, store)
    feed.deliver(store, place)
    given = feed.read_feed(store, place)
    assert sorted((r["load_batch"], r["action"], r["id"], r["is_actual"]) for r in given.collect()) == [
        (2, "close", 1, False), (2, "open", 4, True), (2, "open", 5, True), (3, "close", 4, False), (3, "open", 6, True),
        (4, "close", 5, False), (4, "open", 7, True), (4, "open", 8, True),
    ]
    assert rows_of(feed.follow(copy, given, store.spec)) == rows_of(store.read())
    series = [(r["load_batch"], r["current_keys"]) for r in loads.load_series(store).orderBy("load_batch").collect()]
    assert series == [(2, 3), (3, 3), (4, 4)]
    loads.withdraw_batch(log, store, 3)
    with pytest.raises(RuntimeError, match="rebuilt"):
        feed.deliver(store, place)


def test_erased_users_are_in_no_version_and_stay_away(spark):
    log = DailyLog(spark, scratch_location(spark, "erase-log"))
    log.append(log_rows(spark, *ROWS), by="load_batch")
    store = new_store(spark, "erase")
    loads.run_backfill(log.read(), store, keep_late=True)
    keys = spark.createDataFrame([("a",), ("d",), (None,)], "user_id string")
    others = [v for v in versions(store.read()) if v[1] != "a"]
    gone = loads.erase_keys(log, store, keys)
    assert sorted(tuple(r) for r in gone.collect()) == [
        ("user_changes", 1, "a"), ("user_changes", 4, "a"), ("user_changes", 7, "a"), ("user_changes", 8, "d"),
        ("user_history", 1, "a"), ("user_history", 4, "a"), ("user_history", 6, "a"),
    ]
    assert loads.erase_keys(log, store, keys).count() == 0
    assert versions(store.read()) == others
    for c in store.commits():
        assert store.read(c).where("user_id = 'a'").isEmpty()
    assert [r["id"] for r in store.late_rows().collect()] == [6]
    assert sorted(r["id"] for r in log.read().collect()) == [2, 3, 5, 6, 9, 10]
    # Loads go on with new ids, and a log that is added to keeps the erased rows away.
    log.append(log_rows(spark, (11, "b", "Bea", 80, 5)))
    loads.run_backfill(log.read(), store)
    assert versions(store.read())[-1][:3] == (9, "b", "Bea")
    assert log.read().where("user_id = 'a'").isEmpty()


def test_late_rows_are_kept_once_whenever_they_arrive(spark):
    log, store = loaded(spark, "late")
    assert sorted((r["id"], r["reason"]) for r in store.late_rows().collect()) == [(6, "not_after_mark"), (8, "null_ts")]
    # Late rows for loaded batches, without and with a new batch beside them.
    log = log.unionByName(log_rows(spark, (11, "b", "Old", 5, 1)))
    loads.run_backfill(log, store, keep_late=True)
    loads.run_backfill(log, store, keep_late=True)
    log = log.unionByName(log_rows(spark, (12, "c", "Older", 6, 2), (13, "f", "Flo", 90, 5)))
    loads.run_backfill(log, store, keep_late=True)
    assert sorted(r["id"] for r in store.late_rows().collect()) == [6, 8, 11, 12]


def test_rows_without_a_batch_load(spark):
    for run in (loads.run_cycle, loads.run_backfill):
        store = new_store(spark, "no-batch")
        run(log_rows(spark, (1, "a", "Ann", 1, None)), store)
        assert [v[1] for v in versions(store.read())] == ["a"]


def test_a_publish_stopped_before_its_marker_changes_nothing(spark, monkeypatch):
    log, store = loaded(spark, "stopped", [r for r in ROWS if r[4] < 3])
    before, full = rows_of(store.read()), log_rows(spark, *ROWS)
    with monkeypatch.context() as m:
        m.setattr(store, "_commit", lambda commit: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            loads.run_backfill(full, store)
    assert rows_of(store.read()) == before
    loads.run_backfill(full, store)
    assert rows_of(store.read()) == rows_of(loaded(spark, "straight")[1].read())


def test_loads_open_only_the_days_from_the_mark_on(spark):
    log = DailyLog(spark, scratch_location(spark, "days"))
    rows = log_rows(spark, *ROWS)
    for b in (1, 2, 3, 4):
        log.append(rows.where(f"load_batch = {b}"))
    assert rows_of(log.read().drop("log_date")) == rows_of(rows)
    days = fs.list_names(spark, f"{log.root}/part=00000002")
    assert [d for d in days if d.startswith("log_date")] == ["log_date=2026-07-02", "log_date=2026-07-03", "log_date=__HIVE_DEFAULT_PARTITION__"]
    later = log.read(after=rows.where("id = 5").first()["ts_db"])
    assert sorted(r["id"] for r in later.collect()) == [7, 9, 10]
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan and ">= 2026-07-02" in plan


def test_landing_to_history_completes_after_a_stop(spark, monkeypatch):
    # Made-up landing records: two rows share a key and a time, so the greater name counts.
    t = log_rows(spark, (1, "a", "Ann", 100, 1)).first()["ts_db"]
    records = [(5, " {A} ", "Amy", "Lee", None, "a@example.test", t, t, t), (5, "A", "Abe", "Lee", None, "a@example.test", t, t, t), (6, "z", None, "Lee", None, "z@example.test", t, t, t)]
    records = spark.createDataFrame(records, PERSON_RECORD_SCHEMA)
    place, aside, store = scratch_location(spark, "land"), scratch_location(spark, "land-aside"), new_store(spark, "land-store")
    ingest.landed_log(spark, place).append(log_rows(spark, *ROWS), by="load_batch")
    with monkeypatch.context() as m:
        m.setattr(ingest.loads, "run_backfill", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            ingest.land_and_load(spark, records, place, store, aside)
    for _ in range(2):
        ingest.land_and_load(spark, records, place, store, aside)
        assert versions(store.read())[-1][:5] == (9, "a", "Amy", 100, None)
        assert ingest.read_log(spark, place).count() == len(ROWS) + 2
