"""Seeded, distributed generation of change-log rows: new records, revisions, feed batches.

Randomness comes from an md5 hash of ``seed:row:field`` rather than ``rand()``, so the same
parameters give the same rows whatever the partitioning, and every row is generated on the
executors from ``spark.range``. Names are drawn from small invented word lists; e-mail
domains are reserved example names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.expressions import ntz
from dimledger.spec import USERS, DimensionSpec

# Invented given names and family names for generated records.
FIRST_NAMES = (
    "Ada Alin Bera Cato Dara Edo Fen Gala Hiro Ines Jora Kael Lira Milo Nadi Oren Pia Quin Rhea Sami "
    "Tova Ugo Vela Wren Xeno Yara Zeno Amos Bela Coro"
).split()
LAST_NAMES = (
    "Abel Barro Cendo Dorn Elvar Faro Gisk Holm Ivers Jandl Korr Lund Morsk Nerro Ostra Pell Quarn Rist "
    "Solm Tarn Ulme Varga Wendt Xalo Yorke Zell"
).split()
# Reserved example domains for generated e-mail addresses.
EMAIL_DOMAINS = ("example.com", "example.org", "example.net")


def seeded_hash(seed: int, *parts: Column) -> Column:
    """A reproducible 60-bit non-negative BIGINT from ``seed`` and the given values."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _pick(words: tuple[str, ...] | list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (h % F.lit(len(words))).cast("int") + 1)


def _uuid4(h_hex: Column) -> Column:
    """Format 32 hex digits as a version-4 UUID (version and variant digits fixed)."""
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (F.conv(F.substring(h_hex, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat_ws(
        "-",
        F.substring(h_hex, 1, 8),
        F.substring(h_hex, 9, 4),
        F.concat(F.lit("4"), F.substring(h_hex, 14, 3)),
        F.concat(variant, F.substring(h_hex, 18, 3)),
        F.substring(h_hex, 21, 12),
    )


def _first(seed: int, row: Column, field: str) -> Column:
    return _pick(FIRST_NAMES, seeded_hash(seed, row, F.lit(field)))


def _last(seed: int, row: Column, field: str) -> Column:
    return _pick(LAST_NAMES, seeded_hash(seed, row, F.lit(field)))


def _email(seed: int, row: Column, field: str) -> Column:
    h = seeded_hash(seed, row, F.lit(field))
    return F.lower(
        F.concat(
            _pick(FIRST_NAMES, h), F.lit("."), _pick(LAST_NAMES, F.floor(h / 7)), (F.floor(h / 97) % 1000).cast("string"),
            F.lit("@"), _pick(EMAIL_DOMAINS, F.floor(h / 101)),
        )
    )


def generate_records(spark: SparkSession, n: int, seed: int, clock: str | _dt.datetime, spec: DimensionSpec = USERS) -> DataFrame:
    """``n`` new users stamped at ``clock``: birthdays 1980-01-01 .. 2015-01-01, created
    (and last updated) 2025-01-01 .. 2026-03-15."""
    row = F.col("id")
    born_days = (_dt.date(2015, 1, 1) - _dt.date(1980, 1, 1)).days
    created_secs = int((_dt.datetime(2026, 3, 15) - _dt.datetime(2025, 1, 1)).total_seconds())
    created = F.timestamp_add("SECOND", seeded_hash(seed, row, F.lit("created_at")) % F.lit(created_secs), ntz("2025-01-01 00:00:00"))
    return spark.range(n).select(
        _uuid4(F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit("user_id")))).alias(spec.key),
        _first(seed, row, "first_name").alias("first_name"),
        _last(seed, row, "last_name").alias("last_name"),
        F.date_add(F.lit("1980-01-01").cast("date"), (seeded_hash(seed, row, F.lit("birthday")) % F.lit(born_days)).cast("int")).alias("birthday"),
        _email(seed, row, "email").alias("email"),
        created.alias("created_at"),
        created.alias("updated_at"),
        ntz(clock).alias(spec.sequence),
    )


def sample_rows(log: DataFrame, k: int, seed: int, spec: DimensionSpec = USERS, identity: str | None = None) -> DataFrame:
    """``min(k, rows)`` distinct rows, each set of that size equally likely: the rows with the
    k smallest seeded hashes of their identity (the log id). The limit is the feature: a
    top-k per partition, merged once."""
    ident = F.col(identity or spec.log_id)
    return log.withColumn("_h", seeded_hash(seed, ident)).orderBy("_h", ident).limit(k).drop("_h")


# The six orders of the three tracked columns; a revision redraws the first c of one order.
_ORDERS = ((0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0))


def revise(bases: DataFrame, seed: int, clock: str | _dt.datetime, identity: Column, spec: DimensionSpec = USERS) -> DataFrame:
    """One revision per base row: 1 to 3 distinct tracked columns redrawn, stamped at ``clock``."""
    count = (seeded_hash(seed, identity, F.lit("count")) % 3) + 1
    order = seeded_hash(seed, identity, F.lit("order")) % 6
    tracked = list(spec.tracked)
    redraw = {"first_name": _first, "last_name": _last, "email": _email}
    out = bases
    for pos, col in enumerate(tracked):
        # Rank of this column in the chosen order; it is redrawn when the rank is below c.
        rank = None
        for i, perm in enumerate(_ORDERS):
            at_pos = F.lit(perm.index(pos))
            rank = F.when(order == i, at_pos) if rank is None else rank.when(order == i, at_pos)
        new_value = redraw[col](seed, identity, f"revise:{col}")
        out = out.withColumn(col, F.when(rank < count, new_value).otherwise(F.col(col)))
    return out.select(
        spec.key, "first_name", "last_name", "birthday", "email", "created_at",
        ntz(clock).alias("updated_at"), ntz(clock).alias(spec.sequence),
    )


def mutate_records(log: DataFrame, k: int, seed: int, clock: str | _dt.datetime, spec: DimensionSpec = USERS) -> DataFrame:
    """Revisions of ``min(k, rows)`` sampled log rows, superseded rows included."""
    bases = sample_rows(log, k, seed, spec)
    return revise(bases, seed, clock, F.col(spec.log_id), spec)


def generate_change_batch(
    log: DataFrame, n: int, seed: int, clock: str | _dt.datetime, batch: int, spec: DimensionSpec = USERS
) -> DataFrame:
    """One producer cycle: ``n`` new records at ``clock`` plus ``max(1, n // 10)`` revisions,
    one second later, of rows sampled from the log together with those new records."""
    spark = log.sparkSession
    clock_dt = clock if isinstance(clock, _dt.datetime) else _dt.datetime.fromisoformat(str(clock))
    fresh = generate_records(spark, n, seed, clock_dt, spec)
    cols = list(spec.payload)
    # Sampling identity: the log id for log rows, the (unique, generated) key for new rows.
    pool = log.select(F.concat(F.lit("log:"), F.col(spec.log_id).cast("string")).alias("_ident"), *cols).unionByName(
        fresh.select(F.concat(F.lit("new:"), F.col(spec.key)).alias("_ident"), *cols)
    )
    bases = sample_rows(pool, max(1, n // 10), seed, spec, identity="_ident")
    revisions = revise(bases, seed, clock_dt + _dt.timedelta(seconds=1), F.col("_ident"), spec)
    return fresh.unionByName(revisions).withColumn(spec.batch, F.lit(int(batch)).cast("int"))


def clock_after(log: DataFrame, spec: DimensionSpec = USERS) -> _dt.datetime:
    """A clock one day after the newest timestamp of the log (whole seconds); one row reaches
    the driver."""
    newest = log.agg(F.max(spec.sequence)).first()[0] or _dt.datetime(2026, 1, 1)
    return newest.replace(microsecond=0) + _dt.timedelta(days=1)
