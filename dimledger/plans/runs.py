"""Jobs over a folder of tables, one function per job, each taking ``(spark, folder)``.

The folder holds ``user_changes.parquet`` (the change log), ``user_history.parquet`` (the
history) and ``person_records.parquet`` (landing records). Read-only reports return their
result lazily. Jobs that publish write to a fresh location under the session's checkpoint
folder (``spark.checkpoint.dir``) and return what a reader of that location gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimledger.operators import history as hist
from dimledger.operators import ingest as ingest_ops
from dimledger.operators import merge, profiling, staging, synth
from dimledger.operators.replay import replay
from dimledger.plans import feed, ingest, loads
from dimledger.session import cut_lineage, scratch_location
from dimledger.sources.daily_log import DailyLog
from dimledger.sources.snapshots import SnapshotStore
from dimledger.sources.tables import TableFolder
from dimledger.sources.tables import ensure_tables as _ensure_tables
from dimledger.spec import USERS


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# --- staging and the single merge -------------------------------------------------------


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return staging.high_water_mark(_tables(spark, folder).history())


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return staging.incremental_scan(t.log(), staging.high_water_mark(t.history()))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return staging.latest_per_key(_tables(spark, folder).log())


def stage_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The staged delta, written once so that every later step of a load sees the same rows."""
    return _staged(_tables(spark, folder))[1]


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    history, staged = _staged(t)
    return staging.load_counts(staged, history)


def _staged(t: TableFolder):
    history = t.history()
    return history, cut_lineage(staging.stage_latest(t.log(), staging.mark_value(history)))


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    history, staged = _staged(_tables(spark, folder))
    return merge.detect_changes(staged, history)


def close_changed(spark: SparkSession, folder: str) -> DataFrame:
    history, staged = _staged(_tables(spark, folder))
    return merge.close_changed(history, staged)


def insert_changed(spark: SparkSession, folder: str) -> DataFrame:
    history, staged = _staged(_tables(spark, folder))
    return merge.insert_changed(staged, merge.close_changed(history, staged))


def insert_new(spark: SparkSession, folder: str) -> DataFrame:
    history, staged = _staged(_tables(spark, folder))
    return merge.insert_new(staged, history)


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    history, staged = _staged(_tables(spark, folder))
    return merge.scd2_merge(history, staged)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    history, staged = _staged(_tables(spark, folder))
    inserts = merge.insert_changed(staged, merge.close_changed(history, staged)).unionByName(merge.insert_new(staged, history))
    ids = merge.assign_surrogate_keys(inserts, merge.max_version_id(history))
    return ids.select(USERS.version_id, USERS.key, USERS.valid_from)


# --- durable loads ----------------------------------------------------------------------


def _store(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, scratch_location(spark, name))


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history from the whole log into a new, empty store and read it back."""
    store = _store(spark, "full-load")
    loads.full_load_into(_tables(spark, folder).log(), store)
    return store.read()


def scd2_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One load of the whole log into a store started from the given history."""
    t = _tables(spark, folder)
    store = _store(spark, "cycle")
    loads.start_store(store, t.history())
    loads.run_cycle(t.log(), store)
    return store.read()


def publish_atomic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one load twice over the given history; a reader gets exactly one copy."""
    t = _tables(spark, folder)
    store = _store(spark, "publish")
    loads.start_store(store, t.history())
    loads.run_cycle(t.log(), store, load_id="load-1")
    # A repeated publish of the same load is recognised by its id and adds nothing.
    loads.run_cycle(t.log(), store, load_id="load-1")
    return store.read()


def scd2_replay(spark: SparkSession, folder: str) -> DataFrame:
    """One load per log batch from the given history, published per batch."""
    t = _tables(spark, folder)
    store = _store(spark, "replay")
    loads.start_store(store, t.history())
    loads.run_backfill(t.log(), store)
    return store.read()


def scd2_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One load per log batch from an empty history, published per batch."""
    store = _store(spark, "backfill")
    loads.run_backfill(_tables(spark, folder).log(), store)
    return store.read()


def replay_cycle_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return replay(t.log(), t.history()).report


def scd2_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows, written as the side output of a per-batch backfill and read back."""
    t = _tables(spark, folder)
    store = _store(spark, "late")
    loads.start_store(store, t.history())
    loads.run_backfill(t.log(), store, keep_late=True)
    return store.late_rows()


def log_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the log out by day, one part per batch in ascending order, and read it back."""
    log = DailyLog(spark, scratch_location(spark, "log"))
    log.append(_tables(spark, folder).log(), by=USERS.batch)
    return log.read()


def landing_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """New person records appended to the log, then one load per batch of the longer log."""
    t = _tables(spark, folder)
    store, place, aside = _store(spark, "landed"), scratch_location(spark, "landed-log"), scratch_location(spark, "landed-aside")
    ingest.landed_log(spark, place).append(t.log(), by=USERS.batch)
    loads.start_store(store, t.history())
    ingest.land_and_load(spark, t.person_records(), place, store, aside)
    return store.read()


def _loaded(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, SnapshotStore]:
    """The log, and a store in which one load per batch has run from the given history."""
    t, store = _tables(spark, folder), _store(spark, name)
    loads.start_store(store, t.history())
    loads.run_backfill(t.log(), store)
    return t.log(), store


def withdraw_batch(spark: SparkSession, folder: str, batch: int = 30) -> DataFrame:
    """Load every batch, then take one back out."""
    log, store = _loaded(spark, folder, "withdraw")
    loads.withdraw_batch(log, store, batch)
    return store.read()


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each load opened and closed, delivered from the published loads."""
    _, store = _loaded(spark, folder, "feed")
    place = scratch_location(spark, "delivered")
    feed.deliver(store, place)
    return feed.read_feed(store, place)


def as_of_snapshot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Current keys after each load, from the markers of the published loads."""
    return loads.load_series(_loaded(spark, folder, "series")[1])


def history_in_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The given history and the whole log on one time line, published and read back."""
    t, store = _tables(spark, folder), _store(spark, "event-time")
    loads.start_store(store, t.history())
    loads.rebuild_in_event_time(t.log(), store)
    return store.read()


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the users whose versions are all closed from the log and the history."""
    t, store = _tables(spark, folder), _store(spark, "erase")
    log = DailyLog(spark, scratch_location(spark, "erase-log"))
    log.append(t.log())
    loads.start_store(store, t.history())
    return loads.erase_keys(log, store, hist.closed_keys(store.read()))


def daily_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return hist.daily_change_volume(replay(t.log(), t.history()).opened)


def reconcile_history_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the log with the history that all loads leave."""
    t = _tables(spark, folder)
    return hist.reconcile_history_with_log(t.log(), replay(t.log(), t.history()).history)


def key_churn_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_churn_report(_tables(spark, folder).log())


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _ensure_tables(spark, t.location("user_changes"), t.location("user_history"))


# --- change-log reports -----------------------------------------------------------------


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.batch_manifest(_tables(spark, folder).log())


def duplicate_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_log_rows(_tables(spark, folder).log())


def conflicting_ties(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflicting_ties(_tables(spark, folder).log())


def hot_keys_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.hot_keys_top_k(_tables(spark, folder).log())


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_hot_keys(_tables(spark, folder).log())


def approx_rows_per_key_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_rows_per_key_quantiles(_tables(spark, folder).log())


def approx_distinct_users_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_users_per_batch(_tables(spark, folder).log())


def late_arrivals_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_arrivals_per_batch(_tables(spark, folder).log())


def case_only_changes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.case_only_changes(_tables(spark, folder).log())


def carried_only_changes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.carried_only_changes(_tables(spark, folder).log())


def log_key_activity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.log_key_activity(_tables(spark, folder).log())


def new_keys_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiling.new_keys_per_batch(t.log(), t.history())


# --- history reports --------------------------------------------------------------------


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return hist.current_snapshot(_tables(spark, folder).history())


def as_of_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return hist.as_of_snapshot(_tables(spark, folder).history())


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.key_history(_tables(spark, folder).history())


def version_stats_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return hist.version_stats_per_key(_tables(spark, folder).history())


def versions_opened_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return hist.versions_opened_per_day(_tables(spark, folder).history())


def daily_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hist.daily_current_counts(_tables(spark, folder).history())


def tracked_column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hist.tracked_column_change_counts(_tables(spark, folder).history())


def revert_versions(spark: SparkSession, folder: str) -> DataFrame:
    return hist.revert_versions(_tables(spark, folder).history())


def version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return hist.version_lifetimes(_tables(spark, folder).history())


def as_of_join_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return hist.as_of_join_changes(t.log(), t.history())


def dimension_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return hist.dimension_invariants(_tables(spark, folder).history())


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    return hist.shared_emails(_tables(spark, folder).history())


def pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return hist.pending_changes(t.log(), t.history())


# --- landing records --------------------------------------------------------------------


def conform_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.conform_records(_tables(spark, folder).person_records())


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.enforce_not_null(_tables(spark, folder).person_records())


def dedupe_person_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.dedupe_person_records(_tables(spark, folder).person_records())


def landing_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.landing_batch_report(_tables(spark, folder).person_records())


def rejected_person_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.rejected_person_records(_tables(spark, folder).person_records())



# --- synthetic change-log rows ----------------------------------------------------------

SEED = 42


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of a producer batch of 1,000: 100 log rows, uniformly sampled."""
    return synth.sample_rows(_tables(spark, folder).log(), 100, SEED)


def mutate_records(spark: SparkSession, folder: str) -> DataFrame:
    log = _tables(spark, folder).log()
    return synth.mutate_records(log, 100, SEED, synth.clock_after(log))


def generate_change_batch(spark: SparkSession, folder: str) -> DataFrame:
    log = _tables(spark, folder).log()
    next_batch = (log.agg({"load_batch": "max"}).first()[0] or 0) + 1
    return synth.generate_change_batch(log, 1000, SEED, synth.clock_after(log), next_batch)
