"""A small made-up change log and its loads, for tests of durable jobs."""

import datetime as dt

from dimledger.session import scratch_location
from dimledger.sources.snapshots import SnapshotStore
from dimledger.spec import LOG_SCHEMA

DAY = dt.datetime(2026, 7, 1)


def at(hours):
    return None if hours is None else DAY + dt.timedelta(hours=hours)


def log_rows(spark, *items):
    """Rows of (id, user, first name, hours after DAY or None, load batch)."""
    return spark.createDataFrame([(i, u, n, "Roe", None, "x@example.test", None, None, at(h), b) for i, u, n, h, b in items], LOG_SCHEMA)


# Batch 2 moves the mark to hour 40, which makes row 6 of batch 3 late.
ROWS = [
    (1, "a", "Ann", 1, 1), (2, "b", "Bob", 2, 1), (3, None, "Nia", 3, 1),
    (4, "a", "Anna", 30, 2), (5, "c", "Cid", 40, 2),
    (6, "b", "Bo", 35, 3), (7, "a", "Ann", 50, 3), (8, "d", "Dot", None, 3),
    (9, "c", "Cy", 60, 4), (10, "e", "Eve", 61, 4),
]


def new_store(spark, name, spec=None):
    where = scratch_location(spark, name)
    return SnapshotStore(spark, where) if spec is None else SnapshotStore(spark, where, spec)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def versions(df):
    """(id, user, first name, hour it starts, hour it ends, current) of each version."""

    def hour(t):
        return None if t is None else int((t - DAY).total_seconds() // 3600)

    return sorted((r["id"], r["user_id"], r["first_name"], hour(r["actual_from"]), hour(r["actual_to"]), r["is_actual"]) for r in df.collect())
