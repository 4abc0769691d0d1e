"""Column expressions used across operators.

Everything here builds JVM-side Column expressions, so plans stay inside whole-stage
code generation and no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: str | _dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal. ``F.lit(datetime)`` would give a zoned timestamp and turn
    any ``coalesce`` or comparison with an NTZ column into a zoned one."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def col_of(alias: str | None, name: str) -> Column:
    return F.col(f"{alias}.{name}" if alias else name)


def differs(columns: Iterable[str], left: str | None, right: str | None) -> Column:
    """True when any of ``columns`` differs between two aliased sides, NULL equal to NULL."""
    cond = None
    for c in columns:
        d = ~col_of(left, c).eqNullSafe(col_of(right, c))
        cond = d if cond is None else (cond | d)
    return cond if cond is not None else F.lit(False)


def clean_uuid(c: Column) -> Column:
    """Canonical text of a record key as producers send it: surrounding white space and one
    enclosing pair of braces removed, then lower-cased. NULL stays NULL."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    unbraced = F.regexp_replace(trimmed, r"^\{([\s\S]*)\}$", "$1")
    return F.lower(unbraced)


# A canonical business key: 36 characters of lower-case hex digits and hyphens in
# 8-4-4-4-12 groups.
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_canonical_uuid(c: Column) -> Column:
    return c.rlike(CANONICAL_UUID)
