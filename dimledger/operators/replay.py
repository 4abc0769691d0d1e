"""Many loads in one pass: the history left by one load per change-log batch.

Running one load per batch is a chain of K dependent jobs, each joining the whole history.
This module computes the same history in a handful of distributed passes, exactly:

1. Per key and batch only the newest row can ever be staged, and only if it is newer
   than every row of the key's earlier batches (a load stages the newest row after the
   mark, and the newest visible row is after the mark or nothing of the key is). These
   *events* are at most one per key and batch, so a hot key shrinks to K rows before any
   per-key window runs. They are kept as one row per key that holds its events in order,
   next to the key's current versions in the starting history. Everything below compares
   events of one key, so it works within such a row and moves no data between tasks.
2. Given the marks W_0 .. W_K (W_{k-1} is the mark load k starts from), an event of batch k
   is staged exactly when its sequence value is after W_{k-1}. Once a key has been staged,
   its current versions all hold the staged tracked values, so whether a staged row opens
   a version is a comparison with the key's previous staged row; the first staged row of a
   key is compared with the key's current versions in the starting history.
3. The marks depend on which rows open versions: W_k = max(W_{k-1}, newest opened sequence
   value in load k). They are found by iterating W <- F(W). F(W)_k only depends on
   W_0 .. W_{k-1}, so after i rounds the first i marks are exact and the iteration stops
   after at most K + 1 rounds; in practice two or three. Each round is one pass over the
   checkpointed events plus an aggregate of K rows.
4. Closing times follow from the events: a version closes at the next version its key
   opens; a starting current version closes at the key's first staged row if it differs
   from it, else at the key's first version opened after that.

Ids are numbered load by load as a single load numbers them: by load, then ``actual_from``,
then key with NULL last, above the starting history's greatest id.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.functions.expressions import ntz
from dimledger.functions.ids import number_rows
from dimledger.operators.merge import max_version_id
from dimledger.operators.staging import mark_value
from dimledger.session import cut_lineage
from dimledger.sources.daily_log import since
from dimledger.sources.snapshots import CLOSED_IN, OPENED_IN
from dimledger.spec import USERS, DimensionSpec

_CYCLE = "_cycle"
_EVENTS = "_events"
_STAGED = "_staged"
_OPENED = "_opened"


@dataclass
class ReplayResult:
    """Everything one replay produces; all DataFrames are lazy over checkpointed events."""

    history: DataFrame
    changed: DataFrame  # starting current rows after the loads, plus every opened version
    batches: list
    marks: list[_dt.datetime]  # marks[0] is the starting mark, marks[k] the mark after load k
    start_id: int
    start_rows: int
    report: DataFrame
    late_rows: DataFrame
    opened: DataFrame
    rounds: int
    new_keys: list[int]  # keys that each load made known


def _ntz_array(values: list[_dt.datetime]) -> Column:
    return F.array(*[ntz(v) for v in values])


def _cycle_map(spark, batches: list) -> DataFrame:
    schema = T.StructType([T.StructField("_batch", T.LongType()), T.StructField(_CYCLE, T.IntegerType())])
    return spark.createDataFrame([(int(b), i + 1) for i, b in enumerate(batches)], schema)


def _with_cycle(log: DataFrame, batches: list, spec: DimensionSpec) -> DataFrame:
    """Attach the load number a log row first becomes visible in. Rows of batches before the
    first load, or of none, are visible from the first load; rows after the last load are left out."""
    if spec.batch not in log.columns or len(batches) == 1:
        rows = log if spec.batch not in log.columns or batches == [None] else log.where(F.coalesce(F.col(spec.batch) <= F.lit(batches[0]), F.lit(True)))
        return rows.withColumn(_CYCLE, F.lit(1))
    first, last = batches[0], batches[-1]
    b = F.coalesce(F.col(spec.batch), F.lit(first))
    clamped = log.where(b <= F.lit(last)).withColumn("_batch", F.when(b < F.lit(first), F.lit(first)).otherwise(b).cast("long"))
    # One row per load: sent to the rows, which would otherwise all move to their batch first.
    return clamped.join(F.broadcast(_cycle_map(log.sparkSession, batches)), "_batch").drop("_batch")


def pending_batches(log: DataFrame, spec: DimensionSpec, after: int | None = None) -> list:
    """The log's batches after ``after``, ascending. [None], one load, for rows of no batch."""
    if spec.batch not in log.columns:
        return [None]
    batch = F.col(spec.batch)
    found = [r[0] for r in log.where(batch.isNotNull() if after is None else batch > after).select(batch).distinct().orderBy(batch).collect()]
    return found or ([None] if after is None and not log.isEmpty() else [])


def _events(log: DataFrame, history: DataFrame, batches: list, spec: DimensionSpec) -> DataFrame:
    """One row per key: its events by load, whether the history knows it, and the least and the
    greatest tracked values of its current versions."""
    key, seq = spec.key, spec.sequence
    rows = _with_cycle(log.where(F.col(seq).isNotNull()), batches, spec).select(*spec.payload, spec.log_id, _CYCLE)
    newest_first = [F.col(seq).desc(), F.col(spec.log_id).desc()]
    # Newest row per key and load: a partial WindowGroupLimit trims hot keys map-side.
    w_batch = Window.partitionBy(key, _CYCLE).orderBy(*newest_first)
    newest = rows.withColumn("_rn", F.row_number().over(w_batch)).where("_rn = 1").drop("_rn")
    w_newer = Window.partitionBy(key).orderBy(*newest_first).rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.withColumn("_newer_from", F.min(_CYCLE).over(w_newer))
    events = newest.where(F.col("_newer_from").isNull() | (F.col("_newer_from") > F.col(_CYCLE)))
    image = F.struct(_CYCLE, *[c for c in spec.payload if c != key])
    per_key = events.groupBy(key).agg(F.sort_array(F.collect_list(image)).alias(_EVENTS))

    tracked = F.when(F.col(spec.current) == F.lit(True), F.struct(*spec.tracked))
    # Only keys with rows to load matter, however long the history is. Of a closed version only its key moves.
    summary = (
        history.select(key, tracked.alias("_now"))
        .join(rows.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")
        .groupBy(key)
        .agg(F.lit(True).alias("_known"), F.min("_now").alias("_cur_lo"), F.max("_now").alias("_cur_hi"))
    )
    return per_key.join(summary, key, "left")


def _differ(a: Column, b: Column, spec: DimensionSpec) -> Column:
    cond = F.lit(False)
    for c in spec.tracked:
        cond = cond | ~a.getField(c).eqNullSafe(b.getField(c))
    return cond


def _flagged(events: DataFrame, marks: list[_dt.datetime], spec: DimensionSpec) -> DataFrame:
    """Add each key's staged events, with ``_opens`` for those that open a version, and the latter alone."""
    starts = _ntz_array(marks[:-1])
    lo, hi = F.col("_cur_lo"), F.col("_cur_hi")

    def opens(e: Column, i: Column) -> Column:
        changed = _differ(e, F.get(F.col(_STAGED), i - 1), spec)
        return (
            F.when(F.col(spec.key).isNull(), F.lit(True))
            .when(F.col("_known").isNull(), (i == 0) | changed)
            .when(lo.isNull(), F.lit(False))
            .when(i == 0, _differ(lo, hi, spec) | _differ(e, lo, spec))
            .otherwise(changed)
        )

    staged = events.withColumn(_STAGED, F.filter(_EVENTS, lambda e: e.getField(spec.sequence) > F.element_at(starts, e.getField(_CYCLE))))
    staged = staged.withColumn(_STAGED, F.transform(_STAGED, lambda e, i: e.withField("_opens", opens(e, i))))
    return staged.withColumn(_OPENED, F.filter(_STAGED, lambda e: e.getField("_opens")))


def _next_marks(events: DataFrame, marks: list[_dt.datetime], spec: DimensionSpec) -> list[_dt.datetime]:
    opened = _flagged(events, marks, spec).select(F.inline(_OPENED))
    per_cycle = {r[0]: r[1] for r in opened.groupBy(_CYCLE).agg(F.max(spec.sequence)).collect()}
    out = [marks[0]]
    for k in range(1, len(marks)):
        top = per_cycle.get(k)
        out.append(max(out[-1], top) if top is not None else out[-1])
    return out


def _opened_rows(flagged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per opened version, with its kind and the key's next one: its start and its load."""
    no_key = F.col(spec.key).isNull()

    def with_next(e: Column, i: Column) -> Column:
        following = F.when(~no_key, F.get(F.col(_OPENED), i + 1))
        first = no_key | (F.col("_known").isNull() & (i == 0))
        return F.struct(
            *[e.getField(c).alias(c) for c in (_CYCLE, *spec.payload) if c != spec.key],
            following.getField(spec.sequence).alias("_next_open"),
            following.getField(_CYCLE).alias("_next_open_load"),
            F.when(first, "new").otherwise("changed").alias("_kind"),
        )

    return flagged.select(spec.key, F.inline(F.transform(_OPENED, with_next)))


def replay(
    log: DataFrame,
    history: DataFrame,
    spec: DimensionSpec = USERS,
    batches: list | None = None,
    start_mark: _dt.datetime | None = None,
    start_id: int | None = None,
    start_rows: int | None = None,
) -> ReplayResult:
    """The history after one load per batch in ``batches`` (default: every batch of the log,
    ascending), starting from ``history``. Each load sees every log row of its batch and all
    earlier ones."""
    spark = log.sparkSession
    batches = list(batches) if batches is not None else pending_batches(log, spec)
    w0 = start_mark if start_mark is not None else mark_value(history, spec)
    base_id = start_id if start_id is not None else max_version_id(history, spec)
    if start_rows is None:
        start_rows = history.count()
    k = len(batches)
    if k == 0:
        empty = log.limit(0)
        return ReplayResult(
            history, history.limit(0), [], [w0], base_id, start_rows, _empty_report(spark, spec),
            _late_rows(empty, [None], [w0], spec), empty, 0, [],
        )

    # Rows at or before the starting mark can never be staged, nor can they hide a later
    # row that could: a row they outrank is not after the mark either.
    candidates = since(log, w0, spec)
    events = cut_lineage(_events(candidates, history, batches, spec))

    marks = [w0] * (k + 1)
    rounds = 0
    while True:
        rounds += 1
        nxt = _next_marks(events, marks, spec)
        # After r rounds marks 0..r are exact; loads 1..k only read marks 0..k-1.
        if nxt == marks or rounds >= k:
            marks = nxt
            break
        marks = nxt

    flagged = _flagged(events, marks, spec)
    key = spec.key
    opened = _opened_rows(flagged, spec)
    is_new = F.col("_kind") == "new"
    counted = opened.groupBy(_CYCLE).agg(
        F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("changed"), F.count_if(is_new & F.col(key).isNotNull()).alias("keys")
    ).collect()
    per_cycle_counts = {r[_CYCLE]: (r["new"], r["changed"]) for r in counted}
    # A load never leaves a key without a current version, so only first versions add one.
    new_keys = {r[_CYCLE]: r["keys"] for r in counted}

    versions = opened.select(
        *spec.payload,
        F.col(_CYCLE),
        F.col(spec.sequence).alias(spec.valid_from),
        F.col("_next_open").alias(spec.valid_to),
        F.col("_next_open").isNull().alias(spec.current),
        F.col(_CYCLE).alias(OPENED_IN),
        F.col("_next_open_load").alias(CLOSED_IN),
    )
    versions = number_rows(
        versions,
        [F.col(_CYCLE).asc(), F.col(spec.valid_from).asc(), F.col(key).asc_nulls_last()],
        base_id,
        spec.version_id,
    ).select(*spec.history_columns, OPENED_IN, CLOSED_IN)

    # Starting current versions close at the key's first staged row if they differ from it,
    # else at the first version the key opens after that row.
    first, later = F.get(F.col(_STAGED), F.lit(0)), F.get(F.filter(_STAGED, lambda e, i: (i > 0) & e.getField("_opens")), F.lit(0))
    moment = {"_t": spec.sequence, "_c": _CYCLE}
    firsts = flagged.where(F.col("_cur_lo").isNotNull() & (F.size(_STAGED) > 0)).select(
        key,
        F.struct(*[first.getField(c).alias(c) for c in spec.tracked], *[first.getField(c).alias(n) for n, c in moment.items()]).alias("_first"),
        F.struct(*[later.getField(c).alias(n) for n, c in moment.items()]).alias("_later_open"),
    )
    is_current = F.col(spec.current) == F.lit(True)
    passthrough = history.where(~is_current | F.col(spec.current).isNull())
    h = history.where(is_current).alias("h")
    fk = firsts.alias("f")
    joined = h.join(fk, F.col(f"h.{key}") == F.col(f"f.{key}"), "left")
    differs_first = F.lit(False)
    for c in spec.tracked:
        differs_first = differs_first | ~F.col(f"h.{c}").eqNullSafe(F.col("f._first").getField(c))
    close_at = (
        F.when(F.col("f._first").isNull(), F.lit(None))
        .when(differs_first, F.col("f._first").getField("_t"))
        .otherwise(F.col("f._later_open").getField("_t"))
    )
    close_load = (
        F.when(F.col("f._first").isNull(), F.lit(None))
        .when(differs_first, F.col("f._first").getField("_c"))
        .otherwise(F.col("f._later_open").getField("_c"))
    )
    out = []
    for c in spec.history_columns:
        if c == spec.current:
            out.append(F.when(close_at.isNotNull(), F.lit(False)).otherwise(F.col(f"h.{c}")).alias(c))
        elif c == spec.valid_to:
            out.append(F.when(close_at.isNotNull(), close_at).otherwise(F.col(f"h.{c}")).alias(c))
        else:
            out.append(F.col(f"h.{c}").alias(c))
    out += [F.lit(0).alias(OPENED_IN), close_load.cast("int").alias(CLOSED_IN)]
    changed = joined.select(*out).unionByName(versions)
    result = passthrough.select(*spec.history_columns).unionByName(changed.select(*spec.history_columns))

    report = _report(spark, events, marks, batches, per_cycle_counts, start_rows, spec)
    late = _late_rows(log, batches, marks, spec)
    return ReplayResult(result, changed, batches, marks, base_id, start_rows, report, late, opened, rounds, [new_keys.get(i, 0) for i in range(1, k + 1)])


def _report_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [
            T.StructField(spec.batch, spec.batch_type),
            T.StructField("staged_rows", T.LongType()),
            T.StructField("new_rows", T.LongType()),
            T.StructField("changed_rows", T.LongType()),
            T.StructField("unchanged_rows", T.LongType()),
            T.StructField("dim_rows", T.LongType()),
            T.StructField("mark", T.TimestampNTZType()),
        ]
    )


def _empty_report(spark, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], _report_schema(spec))


def _report(spark, events: DataFrame, marks, batches, per_cycle_counts, start_rows: int, spec: DimensionSpec) -> DataFrame:
    """Per-load counts. A key's newest visible row stays staged in every load while it is
    after the mark (rows that change nothing do not move the mark), so staged rows are
    counted per load from each event's span of loads."""
    k = len(batches)
    starts = _ntz_array(marks[:k])

    def span(e: Column, i: Column) -> Column:
        # Number of loads whose starting mark is before the row; marks never fall, so these
        # are exactly loads 1 .. m.
        m = F.size(F.filter(starts, lambda x: x < e.getField(spec.sequence)))
        replaced = F.get(F.col(_EVENTS), i + 1).getField(_CYCLE)
        return F.struct(e.getField(_CYCLE).alias(_CYCLE), F.least(F.coalesce(replaced - 1, F.lit(k)), m).alias("_until"))

    spans = events.select(F.inline(F.transform(_EVENTS, span))).where(F.col("_until") >= F.col(_CYCLE))
    deltas = (
        spans.select(F.col(_CYCLE).alias("c"), F.lit(1).alias("d"))
        .unionByName(spans.select((F.col("_until") + 1).alias("c"), F.lit(-1).alias("d")))
        .groupBy("c")
        .agg(F.sum("d").alias("d"))
        .collect()
    )
    step = {r["c"]: r["d"] for r in deltas}
    rows = []
    staged = 0
    dim_rows = start_rows
    for i in range(1, k + 1):
        staged += step.get(i, 0)
        new, changed = per_cycle_counts.get(i, (0, 0))
        dim_rows += new + changed
        rows.append((batches[i - 1], staged, new, changed, staged - new - changed, dim_rows, marks[i]))
    return spark.createDataFrame(rows, _report_schema(spec))


def _late_rows(log: DataFrame, batches: list, marks: list, spec: DimensionSpec) -> DataFrame:
    """Log rows that never load: no sequence value, or not after the mark their load starts from."""
    rows = _with_cycle(log, batches, spec)
    start = F.element_at(_ntz_array(marks[: max(1, len(batches))]), F.col(_CYCLE))
    late = rows.withColumn("mark", start).where(F.col(spec.sequence).isNull() | (F.col(spec.sequence) <= F.col("mark")))
    cols = [spec.log_id, spec.key, spec.sequence] + ([spec.batch] if spec.batch in log.columns else [])
    return late.select(
        *cols,
        "mark",
        F.when(F.col(spec.sequence).isNull(), "null_ts").otherwise("not_after_mark").alias("reason"),
    )
