"""Column roles of a versioned dimension and the fixed table schemas.

A :class:`DimensionSpec` names the business key, the tracked columns (a difference opens a
new version), the carried columns (copied into a new version but never the cause of one),
the sequence column that orders versions and the log serial that breaks ties. ``USERS`` is
the preset for the user-record change log this library was first written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DimensionSpec:
    """Names of the columns that play each role in a change log and its history."""

    key: str = "user_id"
    tracked: tuple[str, ...] = ("first_name", "last_name", "email")
    # Columns of a version in their stored order (key, tracked and carried columns and the
    # sequence column). Everything but the key and tracked columns is carried.
    payload: tuple[str, ...] = (
        "user_id",
        "first_name",
        "last_name",
        "birthday",
        "email",
        "created_at",
        "updated_at",
        "ts_db",
    )
    sequence: str = "ts_db"
    log_id: str = "id"
    batch: str = "load_batch"
    batch_type: T.DataType = field(default_factory=T.IntegerType)
    required: tuple[str, ...] = ("first_name", "last_name", "email")
    version_id: str = "id"
    valid_from: str = "actual_from"
    valid_to: str = "actual_to"
    current: str = "is_actual"
    # The mark used when the history holds no sequence value at all.
    floor: str = "1900-01-01 00:00:00"

    @property
    def carried(self) -> tuple[str, ...]:
        return tuple(c for c in self.payload if c not in self.tracked and c not in (self.key, self.sequence))

    @property
    def history_columns(self) -> list[str]:
        return [self.version_id, *self.payload, self.valid_from, self.valid_to, self.current]


USERS = DimensionSpec()

#: Logs and histories are mostly keys, names and times, which zstd stores in far less room than Parquet's default.
COMPRESSION = "zstd"

# Change log of user records: full row images, revisions are further rows with the same key.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ts_db", T.TimestampNTZType()),
        T.StructField("load_batch", T.IntegerType()),
    ]
)

# Versioned dimension: one row per version of a user.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ts_db", T.TimestampNTZType()),
        T.StructField("actual_from", T.TimestampNTZType()),
        T.StructField("actual_to", T.TimestampNTZType()),
        T.StructField("is_actual", T.BooleanType()),
    ]
)

# Raw person records as a producer lands them, before conformance to the log schema.
PERSON_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("record_uuid", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birthday", T.TimestampNTZType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ts_db", T.TimestampNTZType()),
    ]
)
