"""Questions asked of a versioned history: current and past states, per-key timelines,
change frequencies, and checks of the rules a history built by the loader keeps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.expressions import differs, ntz
from dimledger.functions.ids import number_rows
from dimledger.functions.windows import previous_row
from dimledger.operators.staging import high_water_mark, latest_per_key, stage_latest
from dimledger.spec import USERS, DimensionSpec

# The instant an as-of read uses when none is given.
DEFAULT_AS_OF = "2026-05-15 00:00:00"


def current_snapshot(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Rows flagged current, all columns."""
    return history.where(F.col(spec.current) == F.lit(True))


def closed_keys(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Keys that have versions but no current one."""
    is_current = F.coalesce(F.col(spec.current) == F.lit(True), F.lit(False))
    return history.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.max(is_current).alias("_open")).where(~F.col("_open")).select(spec.key)


def as_of_snapshot(history: DataFrame, at: str | _dt.datetime = DEFAULT_AS_OF, spec: DimensionSpec = USERS) -> DataFrame:
    """The versions valid at ``at``: ``actual_from <= at < actual_to`` (open end = forever)."""
    t = ntz(at)
    return history.where(
        F.col(spec.valid_from).isNotNull()
        & (F.col(spec.valid_from) <= t)
        & (F.col(spec.valid_to).isNull() | (t < F.col(spec.valid_to)))
    )


def busiest_key(history: DataFrame, spec: DimensionSpec = USERS):
    """The key with the most rows, ties to the smallest; one row reaches the driver."""
    top = (
        history.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .count()
        .orderBy(F.col("count").desc(), F.col(spec.key).asc())
        .first()
    )
    return top[spec.key] if top else None


def key_history(history: DataFrame, key_value: str | None = None, spec: DimensionSpec = USERS) -> DataFrame:
    """All versions of one key in time order, numbered from 1 by ``actual_from`` then id."""
    if key_value is None:
        key_value = busiest_key(history, spec)
    rows = history.where(F.col(spec.key) == F.lit(key_value))
    numbered = number_rows(rows, [F.col(spec.valid_from).asc_nulls_last(), F.col(spec.version_id).asc()], 0, "version_no")
    return numbered.withColumn("version_no", F.col("version_no").cast("int"))


def version_stats_per_key(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per key: versions, first and last opening, current rows."""
    return (
        history.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(spec.valid_from).alias("first_from"),
            F.max(spec.valid_from).alias("last_from"),
            F.count_if(F.col(spec.current) == F.lit(True)).alias("current_rows"),
        )
    )


def versions_opened_per_day(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per calendar day: versions opened and versions closed."""
    opened = history.select(F.to_date(spec.valid_from).alias("on_date"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = history.select(F.to_date(spec.valid_to).alias("on_date"), F.lit(0).alias("o"), F.lit(1).alias("c"))
    return (
        opened.unionByName(closed)
        .where(F.col("on_date").isNotNull())
        .groupBy("on_date")
        .agg(F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed"))
    )


def daily_current_counts(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """For every day from the first to the last opening day: versions and distinct keys valid
    at the midnight that ends the day.

    A version valid from ``f`` to ``t`` is counted on days ``date(f)`` .. ``date(t) - 1``. The
    counts come from a sweep: +1 where a span starts and -1 after it ends, summed per day
    and accumulated over the (small) day table. Keys are counted from the union of their
    versions' spans, so a key with overlapping versions counts once.
    """
    rows = history.where(F.col(spec.valid_from).isNotNull())
    start = F.to_date(spec.valid_from)
    end = F.when(F.col(spec.valid_to).isNull(), F.lit(None).cast("date")).otherwise(F.date_sub(F.to_date(spec.valid_to), 1))
    spans = rows.select(spec.key, start.alias("s"), end.alias("e")).where(F.col("e").isNull() | (F.col("e") >= F.col("s")))

    # Union of each key's spans: a new run starts when a span begins after every earlier one ended.
    far = F.lit("9999-12-31").cast("date")
    keyed = spans.where(F.col(spec.key).isNotNull()).withColumn("e2", F.coalesce("e", far))
    w = Window.partitionBy(spec.key).orderBy("s", "e2").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_reach", F.max("e2").over(w))
    keyed = keyed.withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("s") > F.date_add("_reach", 1)), 1).otherwise(0))
    keyed = keyed.withColumn("_run", F.sum("_new").over(Window.partitionBy(spec.key).orderBy("s", "e2").rowsBetween(Window.unboundedPreceding, 0)))
    runs = keyed.groupBy(spec.key, "_run").agg(F.min("s").alias("s"), F.max("e2").alias("e2"))
    runs = runs.select("s", F.when(F.col("e2") == far, F.lit(None).cast("date")).otherwise(F.col("e2")).alias("e"))

    def sweep(df: DataFrame, name: str) -> DataFrame:
        ups = df.select(F.col("s").alias("d"), F.lit(1).alias("x"))
        downs = df.where(F.col("e").isNotNull()).select(F.date_add("e", 1).alias("d"), F.lit(-1).alias("x"))
        return ups.unionByName(downs).groupBy("d").agg(F.sum("x").alias(name))

    bounds = rows.agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("on_date"))
    steps = sweep(spans, "dr").join(sweep(runs, "dk"), "d", "full")
    # Steps before the first day still count; fold them onto it.
    steps = steps.join(bounds, how="inner").select(F.greatest("d", "lo").alias("d"), "dr", "dk")
    steps = steps.groupBy("d").agg(F.sum("dr").alias("dr"), F.sum("dk").alias("dk"))
    joined = days.join(steps, days.on_date == steps.d, "left")
    # The day table spans the history's opening days: small, accumulated in one task.
    acc = Window.orderBy("on_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "on_date",
        F.sum(F.coalesce("dr", F.lit(0))).over(acc).cast("bigint").alias("current_rows"),
        F.sum(F.coalesce("dk", F.lit(0))).over(acc).cast("bigint").alias("current_keys"),
    )


def _ordered_versions(history: DataFrame, spec: DimensionSpec, values: list[str], reverse: bool = False, prefix: str = "prev_") -> DataFrame:
    """Versions of non-NULL keys with a neighbour's values, in the order ``actual_from``
    (NULL last, as in SQL's ascending default), then id."""
    rows = history.where(F.col(spec.key).isNotNull()).withColumn("_from_null", F.col(spec.valid_from).isNull())
    bucket = F.coalesce(F.to_date(spec.valid_from), F.lit("9999-12-31").cast("date"))
    out = previous_row(
        rows, spec.key, ["_from_null", spec.valid_from, spec.version_id], values, prefix=prefix, bucket=bucket, reverse=reverse
    )
    return out.drop("_from_null")


def tracked_column_change_counts(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """How often each tracked column changes between a key's consecutive versions."""
    rows = _ordered_versions(history, spec, [spec.version_id, *spec.tracked]).where(F.col(f"prev_{spec.version_id}").isNotNull())
    aggs = [F.count_if(~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias(c) for c in spec.tracked]
    aggs.append(F.count_if(~_any_differs(spec)).alias("none"))
    wide = rows.agg(*aggs)
    names = [*spec.tracked, "none"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("transitions")) for n in names]))
    return wide.select(stacked.alias("r")).select("r.column_name", "r.transitions")


def _any_differs(spec: DimensionSpec):
    cond = F.lit(False)
    for c in spec.tracked:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return cond


def revert_versions(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Versions that bring back an earlier, non-adjacent version's tracked values (A, B, A)."""
    rows = _ordered_versions(history, spec, [spec.version_id])
    # Within one key and one set of tracked values, the earlier equal versions in order.
    w = Window.partitionBy(spec.key, *spec.tracked).orderBy(F.col(spec.valid_from).asc_nulls_last(), F.col(spec.version_id))
    rows = rows.withColumn("_eq1", F.lag(spec.version_id, 1).over(w)).withColumn("_eq2", F.lag(spec.version_id, 2).over(w))
    reverted = F.when(F.col("_eq1").isNull(), F.lit(None)).when(
        F.col("_eq1") == F.col(f"prev_{spec.version_id}"), F.col("_eq2")
    ).otherwise(F.col("_eq1"))
    return rows.withColumn("reverted_to", reverted).where(F.col("reverted_to").isNotNull()).select(
        spec.version_id, spec.key, "reverted_to"
    )


def version_lifetimes(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Seconds each closed version stayed current, to the microsecond."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {spec.valid_from}, {spec.valid_to})")
    return history.where(F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()).select(
        spec.version_id, spec.key, (micros / F.lit(1_000_000.0)).cast("double").alias("seconds")
    )


def as_of_join_changes(log: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Each log row with the id of its key's version valid at its timestamp.

    Log rows and versions of a key are merged in time order and each log row takes the
    latest version opened at or before it, kept when that version is still open at the
    row's time. The carry-forward runs per key and day, with a per-day carry-in, so a hot
    key is spread over its days. Where a key's versions overlap (a dirty history), the rows
    of that key are also checked against its versions directly and the greatest containing
    id wins; clean keys never take that path.
    """
    key, seq = spec.key, spec.sequence
    rows = log.where(F.col(key).isNotNull() & F.col(seq).isNotNull()).select(spec.log_id, key, seq)
    versions = history.where(F.col(key).isNotNull() & F.col(spec.valid_from).isNotNull())

    none_long = F.lit(None).cast("long")
    events = rows.select(
        key, F.col(seq).alias("_t"), F.lit(1).alias("_kind"), F.col(spec.log_id).alias("_lid"), none_long.alias("_vid"),
        F.lit(None).cast("timestamp_ntz").alias("_vto"),
    ).unionByName(
        versions.select(
            key, F.col(spec.valid_from).alias("_t"), F.lit(0).alias("_kind"), none_long.alias("_lid"),
            F.col(spec.version_id).alias("_vid"), F.col(spec.valid_to).alias("_vto"),
        )
    ).withColumn("_d", F.to_date("_t"))
    # Versions sort before log rows at the same instant, and by id among themselves.
    order = [F.col("_t"), F.col("_kind"), F.coalesce("_vid", F.lit(-1)), F.coalesce("_lid", F.lit(-1))]
    own = F.when(F.col("_kind") == 0, F.struct("_vid", "_vto"))
    in_day = F.last(own, ignorenulls=True).over(
        Window.partitionBy(key, "_d").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    day_last = (
        events.where(F.col("_kind") == 0)
        .groupBy(key, "_d")
        .agg(F.max_by(F.struct("_vid", "_vto"), F.struct("_t", "_vid")).alias("_dl"))
    )
    days = events.select(key, "_d").distinct().join(day_last, [key, "_d"], "left")
    earlier = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.last("_dl", ignorenulls=True).over(earlier)).select(key, "_d", "_before")
    carried = events.withColumn("_cv", in_day).where(F.col("_kind") == 1).join(days, [key, "_d"], "left")
    cv = F.coalesce(F.col("_cv"), F.col("_before"))
    hits = carried.select(
        F.col("_lid").alias(spec.log_id),
        key,
        F.col("_t").alias(seq),
        F.when(cv.getField("_vto").isNull() | (F.col("_t") < cv.getField("_vto")), cv.getField("_vid")).alias("_simple"),
    )

    over = _overlap_candidates(versions, spec).alias("o")
    r = rows.alias("r")
    extra = r.join(
        over,
        (F.col(f"r.{key}") == F.col(f"o.{key}"))
        & (F.col(f"o.{spec.valid_from}") <= F.col(f"r.{seq}"))
        & (F.col(f"o.{spec.valid_to}").isNull() | (F.col(f"r.{seq}") < F.col(f"o.{spec.valid_to}"))),
    ).groupBy(F.col(f"r.{spec.log_id}").alias(spec.log_id)).agg(F.max(f"o.{spec.version_id}").alias("_extra"))
    out = hits.join(extra, spec.log_id, "left")
    return out.select(spec.log_id, key, seq, F.greatest("_simple", "_extra").cast("bigint").alias("version_id"))


def _overlap_candidates(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions of keys whose spans overlap: a version that starts before an earlier version
    of its key has ended, and those earlier versions. Clean histories have none."""
    key = spec.key
    w = Window.partitionBy(key).orderBy(F.col(spec.valid_from), F.col(spec.version_id)).rowsBetween(Window.unboundedPreceding, -1)
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    with_reach = versions.withColumn("_reach", F.max(F.coalesce(F.col(spec.valid_to), far)).over(w))
    bad_keys = with_reach.where(F.col("_reach") > F.col(spec.valid_from)).select(key).distinct()
    return versions.join(bad_keys, key, "left_semi").select(key, spec.valid_from, spec.valid_to, spec.version_id)


def shared_emails(history: DataFrame, spec: DimensionSpec = USERS, email: str = "email") -> DataFrame:
    """Normalised emails held by two or more current keys."""
    norm = F.lower(F.regexp_replace(F.col(email), r"^\s+|\s+$", ""))
    rows = history.where((F.col(spec.current) == F.lit(True)) & F.col(spec.key).isNotNull() & F.col(email).isNotNull())
    return (
        rows.select(norm.alias("email"), spec.key)
        .groupBy("email")
        .agg(F.count_distinct(spec.key).alias("key_count"))
        .where(F.col("key_count") >= 2)
    )


def dimension_invariants(history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Every violation of the history's rules, one row per rule broken by a row."""
    key = spec.key
    cur = F.coalesce(F.col(spec.current), F.lit(False))
    row_rules = [
        ("flag", cur != F.col(spec.valid_to).isNull()),
        ("from", F.col(spec.valid_from).isNull() | ~F.col(spec.valid_from).eqNullSafe(F.col(spec.sequence))),
        ("interval", F.col(spec.valid_to) <= F.col(spec.valid_from)),
        ("required", F.greatest(*[F.col(c).isNull() for c in spec.required])),
    ]
    found = []
    for name, cond in row_rules:
        found.append(history.where(F.coalesce(cond, F.lit(False))).select(F.lit(name).alias("rule_name"), spec.version_id, key))

    keyed = history.where(F.col(key).isNotNull())
    per_key = keyed.groupBy(key).agg(
        F.count_if(cur).alias("_cur"),
        F.max_by(
            F.col(spec.version_id), F.struct(F.col(spec.valid_from).isNull(), F.col(spec.valid_from), F.col(spec.version_id))
        ).alias("_last"),
    )
    multi = keyed.join(per_key.where("_cur > 1").select(key), key, "left_semi").where(cur)
    found.append(multi.select(F.lit("current").alias("rule_name"), spec.version_id, key))
    found.append(per_key.where("_cur = 0").select(F.lit("closed_only").alias("rule_name"), F.col("_last").alias(spec.version_id), key))

    prev = _ordered_versions(history, spec, [spec.version_id, *spec.tracked])
    same = prev.where(F.col(f"prev_{spec.version_id}").isNotNull() & ~_any_differs(spec))
    found.append(same.select(F.lit("same").alias("rule_name"), spec.version_id, key))
    nxt = _ordered_versions(history, spec, [spec.version_id, spec.valid_from], reverse=True, prefix="next_")
    gap = nxt.where(F.col(f"next_{spec.version_id}").isNotNull() & ~F.col(spec.valid_to).eqNullSafe(F.col(f"next_{spec.valid_from}")))
    found.append(gap.select(F.lit("gap").alias("rule_name"), spec.version_id, key))

    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def pending_changes(log: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Staged keys whose next load closes a current version, with the columns that differ."""
    staged = stage_latest(log, high_water_mark(history, spec), spec).where(F.col(spec.key).isNotNull())
    s = staged.alias("s")
    c = history.where(F.col(spec.current) == F.lit(True)).join(
        staged.select(spec.key), spec.key, "left_semi"
    ).alias("c")
    joined = s.join(c, (F.col(f"s.{spec.key}") == F.col(f"c.{spec.key}")) & differs(spec.tracked, "s", "c"))
    flags = F.struct(*[(~F.col(f"s.{x}").eqNullSafe(F.col(f"c.{x}"))).alias(f"{x}_changed") for x in spec.tracked])
    agg = joined.groupBy(F.col(f"s.{spec.key}").alias(spec.key)).agg(
        F.max(F.col(f"c.{spec.version_id}")).alias("version_id"),
        F.max_by(flags, F.col(f"c.{spec.version_id}")).alias("_f"),
    )
    return agg.select(spec.key, "version_id", *[F.col(f"_f.{x}_changed").alias(f"{x}_changed") for x in spec.tracked])


def daily_change_volume(opened: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Per day, the versions that a replay's loads ``opened``, by kind: first versions of new keys,
    later versions of known keys, and versions without a key. Silent days in between count zero."""
    no_key, new = F.col(spec.key).isNull(), F.col("_kind") == "new"
    per_day = opened.groupBy(F.to_date(spec.sequence).alias("on_date")).agg(
        F.count_if(~no_key & new).alias("new_keys"), F.count_if(~no_key & ~new).alias("changed_keys"), F.count_if(no_key).alias("null_keys")
    )
    span = per_day.agg(F.min("on_date").alias("a"), F.max("on_date").alias("z")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "z")).alias("on_date"))
    return days.join(per_day, "on_date", "left").na.fill(0)


def reconcile_history_with_log(log: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Keys whose newest log row the history doesn't show: it came late, lost a tie, or the key had
    been closed. Gives that row's id and the key's newest version, if there is one."""
    newest = latest_per_key(log.where(F.col(spec.key).isNotNull()), spec).select(spec.key, spec.sequence, spec.log_id, *spec.tracked).alias("l")
    order = Window.partitionBy(spec.key).orderBy(F.col(spec.sequence).desc_nulls_last(), F.col(spec.version_id).desc())
    versions = history.where(F.col(spec.key).isNotNull()).withColumn("_n", F.row_number().over(order)).where("_n = 1").alias("v")
    older = F.col(f"l.{spec.sequence}") < F.col(f"v.{spec.sequence}")
    shown = F.col("v._n").isNotNull() & (F.coalesce(older, F.lit(False)) | ~differs(spec.tracked, "l", "v"))
    return newest.join(versions, F.col(f"l.{spec.key}") == F.col(f"v.{spec.key}"), "left").where(~shown).select(
        F.col(f"l.{spec.key}").alias(spec.key), F.col(f"l.{spec.log_id}").alias("log_id"), F.col(f"v.{spec.version_id}").alias("version_id"), F.col(f"v.{spec.current}").alias(spec.current)
    )
