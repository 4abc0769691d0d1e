"""Durable loads: read the published history, compute, publish atomically.

* :func:`run_cycle` - one load over every log row visible now.
* :func:`run_backfill` - one load per log batch in batch order, computed in one pass and
  published batch by batch, resuming after the last published batch when restarted. Log rows
  that came too late for their load are published with it.
* :func:`withdraw_batch` - the history as if a batch had never arrived.

A load that opens no version and finds no late row publishes nothing. A load on an empty history
is a full load: every staged row opens a version and ids start at 1.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.operators.event_time import history_in_event_time
from dimledger.operators.replay import ReplayResult, pending_batches, replay
from dimledger.session import cut_lineage
from dimledger.sources import fs
from dimledger.sources.daily_log import DailyLog
from dimledger.sources.snapshots import Commit, SnapshotStore, late_schema
from dimledger.spec import COMPRESSION, DimensionSpec


@dataclass
class LoadOutcome:
    commit: Commit | None
    published: bool
    counts: dict


def start_store(store: SnapshotStore, history: DataFrame | None) -> Commit | None:
    """Publish ``history`` as the store's first version unless the store already has one."""
    head = store.latest()
    return head if head is not None or history is None else store.initialise(history)


def _nothing_yet(spec: DimensionSpec) -> Commit:
    return Commit(0, [], [], _dt.datetime.fromisoformat(spec.floor), 0, 0, counts={"current_keys": 0})


def without_withdrawn(log: DataFrame, withdrawn: list[int], spec: DimensionSpec) -> DataFrame:
    """``log`` without the rows of withdrawn batches."""
    if not withdrawn or spec.batch not in log.columns:
        return log
    return log.where(~F.coalesce(F.col(spec.batch).isin(withdrawn), F.lit(False)))


def _replay_from(store: SnapshotStore, base: Commit, log: DataFrame, batches: list) -> ReplayResult:
    history = store.read(base if base.version else None)
    return replay(log, history, store.spec, batches=batches, start_mark=base.mark, start_id=base.max_id, start_rows=base.rows)


def _loads(result: ReplayResult, base: Commit, spec: DimensionSpec) -> list[dict]:
    """What the marker of each load says, for the loads that staged rows."""
    loads, opened, keys = [], 0, base.counts.get("current_keys")
    for i, row in enumerate(result.report.collect()):
        opened += row["new_rows"] + row["changed_rows"]
        counts = {k: row[f"{k}_rows"] for k in ("staged", "new", "changed", "unchanged")}
        if keys is not None:
            keys += result.new_keys[i]
            counts["current_keys"] = keys
        if row["staged_rows"]:
            loads.append({
                "load": i + 1, "mark": row["mark"], "max_id": result.start_id + opened, "rows": result.start_rows + opened,
                "batch": row[spec.batch], "load_id": f"batch-{row[spec.batch]}", "counts": counts,
            })
    return loads


def _write_late(store: SnapshotStore, result: ReplayResult, head: Commit, pending: list) -> str | None:
    """Write the late rows that have arrived since the last load; their folder, or None."""
    spec, late = store.spec, result.late_rows
    if head.seen_id is not None:
        arrived = F.col(spec.log_id) > head.seen_id
        if pending and pending != [None]:
            arrived = arrived | F.coalesce(F.col(spec.batch) >= F.lit(pending[0]), F.lit(False))
        late = late.where(arrived)
    path = f"{store.location}/data/late-{uuid.uuid4().hex}"
    late.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in late_schema(spec)]).write.option("compression", COMPRESSION).parquet(path)
    if store.spark.read.schema(T.StructType([T.StructField(spec.log_id, T.LongType())])).parquet(path).isEmpty():
        fs.delete_own(store.spark, path)
        return None
    return path


def _run(log: DataFrame, store: SnapshotStore, batches: list, pending: list, load_id: str | None, keep_late: bool) -> LoadOutcome:
    spec, head = store.spec, store.latest() or _nothing_yet(store.spec)
    result = _replay_from(store, head, log, batches)
    loads = _loads(result, head, spec)
    if loads and load_id is not None:
        loads[-1]["load_id"] = load_id
    counts = {k: sum(x["counts"][k] for x in loads) for k in ("staged", "new", "changed", "unchanged")}
    shared = {}
    if keep_late:
        seen = log if head.seen_id is None else log.where(F.col(spec.log_id) > head.seen_id)
        greatest = seen.agg(F.max(spec.log_id)).first()[0]
        shared = {"late": _write_late(store, result, head, pending), "seen_id": head.seen_id if greatest is None else greatest}
    if counts["new"] + counts["changed"]:
        return LoadOutcome(store.publish_loads(result.changed, head, loads, **shared), True, counts)
    if shared.get("late"):  # the history stays as it is
        return LoadOutcome(store.note(head, **shared), False, counts)
    return LoadOutcome(head if head.version else None, False, counts)


def run_cycle(log: DataFrame, store: SnapshotStore, load_id: str | None = None) -> LoadOutcome:
    """One load of every visible log row into the published history. A load whose ``load_id`` is
    already published is not run again."""
    spec, head = store.spec, store.latest()
    if head is not None and load_id is not None and head.load_id == load_id:
        return LoadOutcome(head, False, {})
    log = without_withdrawn(log, head.withdrawn if head else [], spec)
    last = log.agg(F.max(spec.batch)).first()[0] if spec.batch in log.columns else None
    return _run(log, store, [last], [], load_id or f"cycle-after-{head.version if head else 0}", False)


def run_backfill(log: DataFrame, store: SnapshotStore, keep_late: bool = False) -> Commit | None:
    """One load per log batch, ascending, each seeing its own and all earlier batches.

    All pending loads are computed in one pass and written once; then one marker per load
    that staged rows is published, in order, each an atomic step. A restart continues after
    the last published batch. When there is no new batch, rows may still have come for earlier
    ones: those after the mark load now. Rows without a batch take part in the first load.

    With ``keep_late``, rows that can never load (no sequence value, or not after the mark their
    load starts from) are published with the loads, each once, whenever they arrive.
    """
    spec, head = store.spec, store.latest()
    done = head.batch if head is not None else None
    log = without_withdrawn(log, head.withdrawn if head else [], spec)
    pending = pending_batches(log, spec, done)
    if not pending and done is None:
        return head
    return _run(log, store, pending or [done], pending, None if pending else f"cycle-after-{head.version}", keep_late).commit


def withdraw_batch(log: DataFrame, store: SnapshotStore, batch: int) -> Commit | None:
    """Take ``batch`` back out of the published history, as if it had never arrived.

    The history before its load is taken up again and all later loads are worked out anew from
    ``log``, since the batch also moved the mark. The result, ids included, replaces the history
    in one step, and no later load takes rows of the batch. Withdrawing it again changes nothing.
    """
    spec, head = store.spec, store.latest()
    if head is None or batch in head.withdrawn:
        return head
    withdrawn = sorted([*head.withdrawn, batch])
    if head.batch is None or head.batch < batch:
        return store.note(head, withdrawn=withdrawn)
    # The latest version that no withdrawn batch has touched.
    base = [c for c in store.commits() if all(c.batch is None or c.batch < b or (b in c.withdrawn and b != batch) for b in withdrawn)]
    base = base[-1] if base else _nothing_yet(spec)
    kept = without_withdrawn(log, withdrawn, spec)
    again = [b for b in pending_batches(kept, spec, base.batch) if b is None or b <= head.batch] or [head.batch]
    result = _replay_from(store, base, kept, again)
    loads = _loads(result, base, spec)
    opened = sum(x["counts"]["new"] + x["counts"]["changed"] for x in loads)
    load = {
        "load": len(again), "mark": result.marks[-1], "max_id": base.max_id + opened, "rows": base.rows + opened, "batch": head.batch,
        "load_id": f"without-{batch}", "counts": {"current_keys": loads[-1]["counts"].get("current_keys") if loads else base.counts.get("current_keys")},
    }
    return store.replace_loads(result.changed, head, base, load, withdrawn=withdrawn, seen_id=head.seen_id)


def full_load_into(log: DataFrame, store: SnapshotStore) -> LoadOutcome:
    """First load into an empty store: the newest row per key after the floor opens a version."""
    if store.latest() is not None:
        raise RuntimeError("full load needs an empty history")
    return run_cycle(log, store, load_id="full-load")


def load_series(store: SnapshotStore) -> DataFrame:
    """Per published load that opened a version: its batch, mark and number of current keys, as
    the markers recorded them. No row of the history is read."""
    spec = store.spec
    schema = T.StructType([T.StructField(spec.batch, spec.batch_type), T.StructField("mark", T.TimestampNTZType()), T.StructField("current_keys", T.LongType())])
    loads = [c for c in store.commits() if c.counts.get("new", 0) + c.counts.get("changed", 0)]
    return store.spark.createDataFrame([(c.batch, c.mark, c.counts.get("current_keys")) for c in loads], schema)


def erase_keys(log: DailyLog, store: SnapshotStore, keys: DataFrame) -> DataFrame:
    """Erase all rows of ``keys`` from the log and from every published version of the history.
    Returns table_name, id and key of each erased row; a second run finds none."""
    spec = store.spec
    columns = [F.col("id"), F.col(spec.key)]
    keys = cut_lineage(keys)
    # The log goes first, so that no load in between can bring a user back.
    in_log = log.erase(keys).select(F.lit("user_changes").alias("table_name"), F.col(spec.log_id).alias("id"), spec.key)
    in_history = store.erase(keys).select(F.lit("user_history").alias("table_name"), F.col(spec.version_id).alias("id"), spec.key)
    return in_log.unionByName(in_history).select("table_name", *columns)


def rebuild_in_event_time(log: DataFrame, store: SnapshotStore) -> Commit:
    """Publish the history in which every change stands at its own time, in one step."""
    head = store.latest()
    log = without_withdrawn(log, head.withdrawn if head else [], store.spec)
    return store.publish_whole(history_in_event_time(log, store.read(head), store.spec), head, load_id="event-time")
