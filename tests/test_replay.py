"""The one-pass replay equals a loop of single loads, and durable backfills resume exactly."""

import datetime as dt

from pyspark.sql import functions as F

from folders import data_dir
from dimledger.operators import merge, staging
from dimledger.operators.replay import _events, replay
from dimledger.plans import loads
from dimledger.session import scratch_location
from dimledger.sources.snapshots import SnapshotStore
from dimledger.sources.tables import TableFolder
from dimledger.spec import HISTORY_SCHEMA, LOG_SCHEMA, USERS


def loop_of_loads(log, history):
    """Brute force in plain Python: per batch, stage, close, insert changed, insert new."""
    spec, names = USERS, HISTORY_SCHEMA.fieldNames()
    rows, versions = [r.asDict() for r in log.collect()], [r.asDict() for r in history.collect()]
    for b in sorted({r["load_batch"] for r in rows if r["load_batch"] is not None}):
        mark = max([v["ts_db"] for v in versions if v["ts_db"] is not None], default=dt.datetime.fromisoformat(spec.floor))
        staged = {}
        for r in rows:
            if r["load_batch"] is None or r["load_batch"] > b or r["ts_db"] is None or r["ts_db"] <= mark:
                continue
            best = staged.get(r["user_id"])
            if best is None or (r["ts_db"], r["id"]) > (best["ts_db"], best["id"]):
                staged[r["user_id"]] = r
        opened, known = {k for k in staged if k is None}, {v["user_id"] for v in versions}
        opened |= staged.keys() - known
        for v in versions:
            s = staged.get(v["user_id"]) if v["user_id"] is not None else None
            if s is None:
                continue
            if v["is_actual"] and any(v[c] != s[c] for c in spec.tracked):
                v.update(is_actual=False, actual_to=s["ts_db"])
            if v["actual_to"] == s["ts_db"]:
                opened.add(v["user_id"])
        last = max((v["id"] for v in versions), default=0)
        order = sorted(opened, key=lambda k: (staged[k]["ts_db"], k is None, k or ""))
        for i, key in enumerate(order, last + 1):
            versions.append({**staged[key], "id": i, "actual_from": staged[key]["ts_db"], "actual_to": None, "is_actual": True})
    return log.sparkSession.createDataFrame([tuple(v[c] for c in names) for v in versions], HISTORY_SCHEMA)


def assert_same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_one_pass_replay_equals_loop_of_loads_on_odd_tables(spark):
    t = TableFolder(spark, str(data_dir() / "odd"))
    log, history = t.log(), t.history()
    result = replay(log, history)
    assert_same(result.history, loop_of_loads(log, history))


def test_backfill_from_empty_history_equals_loop(spark):
    t = TableFolder(spark, str(data_dir() / "sf0.001"))
    log = t.log()
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    store = SnapshotStore(spark, scratch_location(spark, "test-backfill"))
    loads.run_backfill(log, store)
    assert_same(store.read(), loop_of_loads(log, empty))


def test_backfill_resumes_after_stop_and_publishes_each_batch(spark):
    t = TableFolder(spark, str(data_dir() / "sf0.001"))
    log, history = t.log(), t.history()
    full = replay(log, history)

    store = SnapshotStore(spark, scratch_location(spark, "test-resume"))
    loads.start_store(store, history)
    # A run that stopped after batch 20: only those batches had arrived.
    loads.run_backfill(log.where("load_batch <= 20"), store)
    assert store.latest().batch == 20
    halfway = replay(log.where("load_batch <= 20"), history)
    assert_same(store.read(), halfway.history)

    loads.run_backfill(log, store)
    assert_same(store.read(), full.history)
    # Running again publishes nothing new.
    version = store.latest().version
    loads.run_backfill(log, store)
    assert store.latest().version == version


def test_single_cycle_matches_stepwise_merge(spark):
    t = TableFolder(spark, str(data_dir() / "odd"))
    log, history = t.log(), t.history()
    staged = staging.stage_latest(log, staging.mark_value(history))
    expected = merge.scd2_merge(history, staged)
    store = SnapshotStore(spark, scratch_location(spark, "test-cycle"))
    loads.start_store(store, history)
    outcome = loads.run_cycle(log, store)
    assert outcome.published
    assert_same(store.read(), expected)
    # Rerunning the load on its own output changes nothing.
    before = store.read()
    loads.run_cycle(log, store)
    assert_same(store.read(), before)


BASE = dt.datetime(2026, 1, 1, 10, 0)

# A hand-worked scenario of six loads; names and addresses are made up for the test.
# (load, log id, key, first, last, email, birthday, minutes after BASE or None)
GOLDEN_LOG = [
    (1, 1, "A", "Ann", "Lee", "a1@x.example", "1990-01-01", 1),
    (1, 2, "B", "Bob", "Ray", "b1@x.example", "1991-01-01", 2),
    (1, 3, "B", "Bob", "Roy", "b1@x.example", "1991-01-01", 3),
    (1, 4, "C", "Cy", "Fox", "c1@x.example", "1992-01-01", 4),
    (2, 5, "A", "Ann", "Lee", "a2@x.example", "1990-01-01", 5),
    (2, 6, "D", "Di", "Poe", "d1@x.example", "1993-01-01", 6),
    (2, 7, "B", "Bob", "Kim", "b1@x.example", "1991-01-01", 7),
    (2, 8, "B", "Bob", "Roy", "b1@x.example", "1991-01-01", 8),
    (2, 9, "C", "Cy", "Fox", "c1@x.example", "1982-02-02", 9),
    (4, 10, "E", "Ed", "Orr", "e1@x.example", "1994-01-01", 6),
    (4, 11, "A", "Amy", "Lee", "a2@x.example", "1990-01-01", 2),
    (4, 12, "D", "Dee", "Poe", "d1@x.example", "1993-01-01", 7),
    (4, 13, "C", "Cyd", "Fox", "c1@x.example", "1992-01-01", 8),
    (4, 14, "F", "Flo", "Day", "f1@x.example", "1995-01-01", None),
    (5, 15, "A", "Ann", "Lee", "a3@x.example", "1990-01-01", 10),
    (5, 16, "A", "Ann", "Lee", "a1@x.example", "1990-01-01", 10),
    (5, 17, None, "Nia", "Nul", "n1@x.example", "1996-01-01", 11),
    (5, 18, None, "Noa", "Nul", "n1@x.example", "1996-01-01", 12),
    (6, 19, None, "Noa", "Nul", "n1@x.example", "1996-01-01", 13),
    (6, 20, "C", "Cy", "Fix", "c1@x.example", "1982-02-02", 14),
]

# (id, key, first, last, email, birthday, from, to)
GOLDEN_HISTORY = [
    (1, "A", "Ann", "Lee", "a1@x.example", "1990-01-01", 1, 5),
    (2, "B", "Bob", "Roy", "b1@x.example", "1991-01-01", 3, None),
    (3, "C", "Cy", "Fox", "c1@x.example", "1992-01-01", 4, 14),
    (4, "A", "Ann", "Lee", "a2@x.example", "1990-01-01", 5, 10),
    (5, "D", "Di", "Poe", "d1@x.example", "1993-01-01", 6, 7),
    (6, "D", "Dee", "Poe", "d1@x.example", "1993-01-01", 7, None),
    (7, "A", "Ann", "Lee", "a1@x.example", "1990-01-01", 10, None),
    (8, None, "Noa", "Nul", "n1@x.example", "1996-01-01", 12, None),
    (9, None, "Noa", "Nul", "n1@x.example", "1996-01-01", 13, None),
    (10, "C", "Cy", "Fix", "c1@x.example", "1982-02-02", 14, None),
]

# (load, staged, new, changed, unchanged, history rows, mark in minutes)
GOLDEN_COUNTS = [(1, 3, 3, 0, 0, 3, 4), (2, 4, 1, 1, 2, 5, 6), (4, 3, 0, 1, 2, 6, 7), (5, 4, 1, 1, 2, 8, 12), (6, 2, 1, 1, 0, 10, 14)]


def at(minutes):
    return None if minutes is None else BASE + dt.timedelta(minutes=minutes)


def golden_log(spark):
    rows = []
    for load, lid, key, first, last, email, born, t in GOLDEN_LOG:
        ts = at(t)
        rows.append(
            (lid, key, first, last, dt.date.fromisoformat(born), email, BASE,
             None if ts is None else ts - dt.timedelta(hours=1), ts, load)
        )
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_golden_scenario(spark):
    log = golden_log(spark)
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    result = replay(log, empty)
    got = sorted(
        (r["id"], r["user_id"], r["first_name"], r["last_name"], r["email"], r["birthday"].isoformat(), r["actual_from"], r["actual_to"], r["is_actual"])
        for r in result.history.collect()
    )
    want = sorted(
        (i, k, f, ln, e, b, at(a), at(z), z is None) for i, k, f, ln, e, b, a, z in GOLDEN_HISTORY
    )
    assert got == want
    report = sorted(tuple(r) for r in result.report.collect())
    assert report == [(c, s, n, ch, u, d, at(m)) for c, s, n, ch, u, d, m in GOLDEN_COUNTS]

    late = {r["id"]: r["reason"] for r in result.late_rows.collect()}
    assert late == {10: "not_after_mark", 11: "not_after_mark", 14: "null_ts"}

    # The durable backfill publishes the same history.
    store = SnapshotStore(spark, scratch_location(spark, "test-golden"))
    loads.run_backfill(log, store)
    assert_same(store.read(), result.history)


def test_rows_of_a_key_stay_together_through_all_loads(spark):
    """Once each key's rows are together, working out its versions moves none of them again, nor do
    log rows move to find their load."""
    t = TableFolder(spark, str(data_dir() / "sf0.001"))
    result = replay(t.log(), t.history())
    for rows in (result.opened, result.late_rows):
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_names_of_closed_versions_stay_where_they_are(spark):
    """What a load needs of a version is picked before versions move to meet the log's keys."""
    t = TableFolder(spark, str(data_dir() / "sf0.001"))
    plan = _events(t.log(), t.history(), [1, 2], USERS)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    side = next(plan[i + 1] for i, line in enumerate(plan) if "Join LeftSemi" in line)
    assert "CASE WHEN is_actual" in side
