"""A change log on storage, laid out by day and added to in parts that appear whole.

Layout::

    <location>/part=<number>/log_date=<day>/*.parquet

Every part is written aside and moved into place by one rename, so a reader sees all of it or
nothing. Rows lie under the day of their sequence value, whichever part they came with, so late
rows join days that earlier parts already wrote and nothing written before is touched. A reader
that names a mark opens only the days from the mark's date on.

Parts are numbered in the order they were added, and log ids rise with it. Parts without the rows
of erased keys replace the old ones through a small file that readers follow.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.functions.expressions import ntz
from dimledger.sources import fs
from dimledger.spec import COMPRESSION, LOG_SCHEMA, USERS, DimensionSpec

DAY = "log_date"
_PART = "part="
_REPLACED = "replaced"


@dataclass(frozen=True)
class DailyLog:
    """The log at ``location``; ``schema`` may have columns beyond those of the log."""

    spark: SparkSession
    location: str
    spec: DimensionSpec = USERS
    schema: T.StructType = LOG_SCHEMA

    @property
    def root(self) -> str:
        return self.location.rstrip("/")

    def create(self) -> bool:
        """Create the log if it is absent; tells whether it existed."""
        existed = fs.exists(self.spark, self.root)
        fs.mkdirs(self.spark, self.root)
        return existed

    def parts(self) -> dict[int, str]:
        """Where the rows of each part lie now."""
        found = {int(n[len(_PART) :]): f"{self.root}/{n}" for n in fs.list_names(self.spark, self.root) if n.startswith(_PART)}
        for name in fs.list_names(self.spark, f"{self.root}/{_REPLACED}"):
            if name.endswith(".json"):
                found |= {int(k): v for k, v in json.loads(fs.read_text(self.spark, f"{self.root}/{_REPLACED}/{name}")).items()}
        return dict(sorted(found.items()))

    def read(self, after: _dt.datetime | None = None, parts: list[int] | None = None) -> DataFrame:
        """The log's rows with their day (NULL without a sequence value). ``after`` keeps the rows
        with a later sequence value, ``parts`` those of some parts."""
        rows = self._rows(parts).drop("part")
        return rows if after is None else since(rows, after, self.spec)

    def _rows(self, parts: list[int] | None) -> DataFrame:
        """Rows with their day and the number of their part."""
        schema = T.StructType([*self.schema.fields, T.StructField(DAY, T.DateType()), T.StructField("part", T.IntegerType())])
        paths = [p for n, p in self.parts().items() if p and (parts is None or n in parts)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        frames = []
        # Replaced parts lie in folders of their own, and days are found below one base each.
        for base in sorted({p.rsplit("/", 1)[0] for p in paths}):
            there = [p for p in paths if p.rsplit("/", 1)[0] == base]
            frames.append(self.spark.read.schema(schema).option("basePath", base).parquet(*there).select(*schema.names))
        return reduce(DataFrame.unionByName, frames)

    def greatest_id(self) -> int:
        """The greatest log id, which the last part with rows holds."""
        for number in reversed(self.parts()):
            found = self.read(parts=[number]).agg(F.max(self.spec.log_id)).first()[0]
            if found is not None:
                return int(found)
        return 0

    def append(self, rows: DataFrame, by: str | None = None, number: int | None = None, arrange: bool = True) -> list[int]:
        """Add ``rows`` in one write, with NULL in columns that they lack; returns the numbers of
        the new parts.

        With ``by``, a column of whole numbers, every value becomes a part, and these appear in
        ascending order. With ``number``, the rows are that part, and nothing happens if it is
        there already. ``arrange`` brings rows of a day together, a day with many rows in several
        files; rows that come in that order need no such shuffle.
        """
        self.create()
        held = self.parts()
        if number is not None and number in held:
            return []
        day = F.to_date(self.spec.sequence)
        given = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        rows = rows.select(*given, day.alias(DAY), (F.lit(0) if by is None else F.coalesce(F.col(by), F.lit(-1))).cast("long").alias("_by"))
        if arrange:
            rows = rows.repartitionByRange("_by", DAY, self.spec.log_id)
        aside = f"{self.root}/.pending-{uuid.uuid4().hex}"
        rows.write.option("compression", COMPRESSION).partitionBy("_by", DAY).parquet(aside)
        values = sorted(int(n[len("_by=") :]) for n in fs.list_names(self.spark, aside) if n.startswith("_by="))
        start = number if number is not None else max(held, default=-1) + 1
        added = []
        for i, value in enumerate(values):
            if not fs.rename_new(self.spark, f"{aside}/_by={value}", f"{self.root}/{_PART}{start + i:08d}"):
                raise RuntimeError(f"part {start + i} was added by another writer")
            added.append(start + i)
        fs.delete_own(self.spark, aside)
        return added

    def erase(self, keys: DataFrame) -> DataFrame:
        """Take out all rows whose key is in ``keys`` (one column, named as the key) and return
        their ids and keys. Parts without such rows stay as they are; the others are written anew
        and replace the old ones in one step. The old folders are no longer read; removing them is
        left to whoever keeps the storage."""
        spec = self.spec
        keys = keys.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
        touched = [r[0] for r in self._rows(None).join(keys, spec.key, "left_semi").select("part").distinct().collect()]
        if not touched:
            return self.read(parts=[]).select(spec.log_id, spec.key)
        aside, rows = f"{self.root}/{_REPLACED}/{uuid.uuid4().hex}", self._rows(touched)
        rows.join(keys, spec.key, "left_anti").write.option("compression", COMPRESSION).partitionBy("part", DAY).parquet(aside)
        written = {int(n[len(_PART) :]): f"{aside}/{n}" for n in fs.list_names(self.spark, aside) if n.startswith(_PART)}
        new = {n: written.get(n, "") for n in touched}
        turn = len([n for n in fs.list_names(self.spark, f"{self.root}/{_REPLACED}") if n.endswith(".json")])
        fs.write_text(self.spark, f"{aside}.pending", json.dumps(new))
        if not fs.rename_new(self.spark, f"{aside}.pending", f"{self.root}/{_REPLACED}/{turn:08d}.json"):
            raise RuntimeError("another erasure of the same log came first")
        return rows.join(keys, spec.key, "left_semi").select(spec.log_id, spec.key)


def since(rows: DataFrame, mark: _dt.datetime, spec: DimensionSpec = USERS) -> DataFrame:
    """Rows after ``mark``; from a log laid out by day, only the days from the mark's date on."""
    later = rows.where(F.col(spec.sequence) > ntz(mark))
    return later.where(F.col(DAY) >= F.lit(mark.date())) if DAY in rows.columns else later
