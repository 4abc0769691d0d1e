"""The Type 2 merge of one staged delta into a history, step by step.

A load compares each staged row with the current versions of its key:

* *changed* - some current version differs in a tracked column: every such version is
  closed (``is_actual`` false, ``actual_to`` = the staged sequence value) and the staged row
  opens a new version;
* *new* - the key is NULL or appears nowhere in the history: the staged row opens a version;
* *unchanged* - otherwise, including keys whose versions are all closed. Nothing happens.

Tracked columns are compared exactly, NULL equal to NULL. Carried columns never cause a
version; their new values appear with the next tracked change.

Every join here first trims the history to the staged keys with a semi-join; Spark broadcasts
the staged keys when their size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.expressions import differs, ntz
from dimledger.functions.ids import number_rows
from dimledger.spec import USERS, DimensionSpec


def open_versions(staged: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """A new current version per staged row: valid from its sequence value, open-ended."""
    return staged.select(
        *spec.payload,
        F.col(spec.sequence).alias(spec.valid_from),
        ntz(None).alias(spec.valid_to),
        F.lit(True).alias(spec.current),
    )


def history_of_staged_keys(history: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History rows whose key is a staged key: the only rows a load can touch."""
    keys = staged.select(spec.key).where(F.col(spec.key).isNotNull())
    return history.join(keys, spec.key, "left_semi")


def detect_changes(staged: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Label each staged row ``new``, ``changed`` or ``unchanged`` against the current history."""
    touched = history_of_staged_keys(history, staged, spec)
    per_key = touched.groupBy(spec.key).agg(
        F.lit(True).alias("_known"),
        F.min(F.when(F.col(spec.current), F.struct(*spec.tracked))).alias("_lo"),
        F.max(F.when(F.col(spec.current), F.struct(*spec.tracked))).alias("_hi"),
    )
    s = staged.alias("s")
    k = per_key.alias("k")
    joined = s.join(k, F.col(f"s.{spec.key}") == F.col(f"k.{spec.key}"), "left")
    any_differs = _struct_differs(spec, F.col("k._lo"), F.col("k._hi"))
    for c in spec.tracked:
        any_differs = any_differs | ~F.col(f"s.{c}").eqNullSafe(F.col("k._lo").getField(c))
    kind = (
        F.when(F.col(f"s.{spec.key}").isNull() | F.col("k._known").isNull(), "new")
        .when(F.col("k._lo").isNotNull() & any_differs, "changed")
        .otherwise("unchanged")
    )
    return joined.select(F.col(f"s.{spec.key}").alias(spec.key), F.col(f"s.{spec.sequence}").alias(spec.sequence), kind.alias("change_kind"))


def _struct_differs(spec: DimensionSpec, a: Column, b: Column) -> Column:
    cond = F.lit(False)
    for c in spec.tracked:
        cond = cond | ~a.getField(c).eqNullSafe(b.getField(c))
    return cond


def close_changed(history: DataFrame, staged: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """Every history row; current versions that differ from their key's staged row are closed
    at the staged sequence value. No row is added or removed."""
    h = history.alias("h")
    s = staged.select(spec.key, *spec.tracked, spec.sequence).alias("s")
    cond = (
        (F.col(f"h.{spec.key}") == F.col(f"s.{spec.key}"))
        & (F.col(f"h.{spec.current}") == F.lit(True))
        & differs(spec.tracked, "h", "s")
    )
    joined = h.join(s, cond, "left")
    hit = F.col(f"s.{spec.key}").isNotNull()
    out = []
    for c in spec.history_columns:
        if c == spec.current:
            out.append(F.when(hit, F.lit(False)).otherwise(F.col(f"h.{c}")).alias(c))
        elif c == spec.valid_to:
            out.append(F.when(hit, F.col(f"s.{spec.sequence}")).otherwise(F.col(f"h.{c}")).alias(c))
        else:
            out.append(F.col(f"h.{c}").alias(c))
    return joined.select(*out)


def insert_changed(staged: DataFrame, closed_history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """New current versions for staged rows whose key has a version closed at that row's
    sequence value, read from the history as ``close_changed`` left it."""
    touched = history_of_staged_keys(closed_history, staged, spec).select(spec.key, spec.valid_to)
    s = staged.alias("s")
    t = touched.alias("t")
    cond = (F.col(f"s.{spec.key}") == F.col(f"t.{spec.key}")) & (F.col(f"t.{spec.valid_to}") == F.col(f"s.{spec.sequence}"))
    return open_versions(s.join(t, cond, "left_semi"), spec)


def insert_new(staged: DataFrame, history: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """First versions for staged rows whose key is NULL or appears in no history row."""
    touched = history_of_staged_keys(history, staged, spec).select(spec.key)
    s = staged.alias("s")
    t = touched.alias("t")
    return open_versions(s.join(t, F.col(f"s.{spec.key}") == F.col(f"t.{spec.key}"), "left_anti"), spec)


def max_version_id(history: DataFrame, spec: DimensionSpec = USERS) -> int:
    """Greatest surrogate key of the history, 0 when it is empty (one aggregate row)."""
    return int(history.agg(F.coalesce(F.max(spec.version_id), F.lit(0)).alias("m")).first()["m"])


def version_order(spec: DimensionSpec = USERS) -> list[Column]:
    """The order in which one load numbers the versions it opens."""
    return [F.col(spec.valid_from).asc(), F.col(spec.key).asc_nulls_last()]


def assign_surrogate_keys(
    new_versions: DataFrame, start_after: int, spec: DimensionSpec = USERS
) -> DataFrame:
    """Number new versions ``start_after`` + 1, 2, ... by ``actual_from`` then key, NULL last."""
    numbered = number_rows(new_versions, version_order(spec), start_after, spec.version_id)
    return numbered.select(*spec.history_columns)


def full_load(staged: DataFrame, spec: DimensionSpec = USERS) -> DataFrame:
    """First load into an empty history: every staged row opens a version, ids from 1."""
    return assign_surrogate_keys(open_versions(staged, spec), 0, spec)


def scd2_merge(
    history: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec = USERS,
    start_after: int | None = None,
) -> DataFrame:
    """Closes, changed inserts and new inserts of one staged delta as one history."""
    closed = close_changed(history, staged, spec)
    inserts = insert_changed(staged, closed, spec).unionByName(insert_new(staged, history, spec))
    base = max_version_id(history, spec) if start_after is None else start_after
    return closed.unionByName(assign_surrogate_keys(inserts, base, spec))
