"""Atomic publishing of a history: readers see the previous or the new history, never a mix.

Layout of a store::

    <store>/data/<name>/part-*.parquet     immutable data folders
    <store>/_commits/00000001.json         one marker per published version

Each publish writes its data into fresh folders beside the old ones and then creates the
next numbered marker, which lists the folders that make up the history. Readers follow the
highest marker, so a publish that stops before its marker leaves the previous history
readable, and a marker that already exists is never overwritten.

Closed versions never change, so a marker keeps pointing at the closed folders of earlier
publishes and each load writes only the versions it closed and the new set of current rows.
The marker also carries the load mark, the greatest id, counts, the last loaded batch and a
load id, so a load that is published twice leaves one copy. It names the folders that hold the
load's own changes, so whoever follows the history gets exactly what was published.

A backfill computes many loads in one pass and writes their rows once, with the load that
opened and the load that closed each version. It then publishes one marker per load whose
folders are read *as of* that load: versions opened later are left out and closes that
happen later are not yet applied. A version's only changing fields are its end and its
current flag, so that view is exactly the history after the load.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimledger.functions.expressions import ntz
from dimledger.sources import fs
from dimledger.sources.tables import read_table
from dimledger.spec import COMPRESSION, HISTORY_SCHEMA, USERS, DimensionSpec

_COMMITS = "_commits"
OPENED_IN = "_opened_load"
CLOSED_IN = "_closed_load"
_ERASED = "_erased"
#: A data folder below the store's location, in the path of a file.
_FOLDER = r"/(data/\d+-[0-9a-f]{32}/rows=\w+|data/late-[0-9a-f]{32}|_erased/[0-9a-f]{32}/\w+/part=\w+)/[^/]+$"
_LOADED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(OPENED_IN, T.IntegerType()), T.StructField(CLOSED_IN, T.IntegerType())])


@dataclass
class Commit:
    """What one marker says about the version it publishes."""

    version: int
    closed_parts: list[dict]  # {"path": folder, "as_of": load number of a backfill view or None}
    current_parts: list[dict]
    mark: _dt.datetime
    max_id: int
    rows: int
    batch: int | None = None
    load_id: str | None = None
    counts: dict = field(default_factory=dict)  # staged, new, changed, unchanged and current_keys
    #: The load's own changes: folders, and the number that the load has in them.
    changes: dict | None = None
    #: Greatest log id that this and earlier loads have seen.
    seen_id: int | None = None
    #: Folder of rows that came too late for this load or for those published with it.
    late: str | None = None
    #: Batches that loads leave out.
    withdrawn: list[int] = field(default_factory=list)
    #: The history doesn't continue the version before: loads were undone or everything was worked out anew.
    rebuilt: bool = False

    @property
    def parts(self) -> list[dict]:
        return [*self.closed_parts, *self.current_parts]

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "mark": self.mark.isoformat(sep=" ")})

    @staticmethod
    def from_json(text: str) -> Commit:
        d = json.loads(text)
        return Commit(**{**d, "mark": _dt.datetime.fromisoformat(d["mark"])})


def _carried(parts: list[dict]) -> list[dict]:
    """Closed folders a new version keeps: a backfill view contributes only its closed rows,
    as its other rows are current in that view and are rewritten by the next load."""
    return [dict(p, closed_only=True) if p.get("as_of") is not None else p for p in parts]


class SnapshotStore:
    """A published history at ``location``."""

    def __init__(self, spark: SparkSession, location: str, spec: DimensionSpec = USERS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.spec = spec

    def _marker(self, version: int) -> str:
        return f"{self.location}/{_COMMITS}/{version:08d}.json"

    def versions(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.location}/{_COMMITS}")
        return [int(n[:8]) for n in names if n.endswith(".json") and n[:8].isdigit()]

    def commit(self, version: int) -> Commit:
        return Commit.from_json(fs.read_text(self.spark, self._marker(version)))

    def latest(self) -> Commit | None:
        versions = self.versions()
        return self.commit(versions[-1]) if versions else None

    def commits(self, after: int = 0) -> list[Commit]:
        """The markers of all versions after ``after``, oldest first."""
        return [self.commit(v) for v in self.versions() if v > after]

    def _replaced(self) -> dict[str, str]:
        """Folders that were written anew without erased rows, and what to read instead."""
        found: dict[str, str] = {}
        for name in fs.list_names(self.spark, f"{self.location}/{_ERASED}"):
            if name.endswith(".json"):
                found |= json.loads(fs.read_text(self.spark, f"{self.location}/{_ERASED}/{name}"))
        return found

    def _current_folders(self, parts: list[dict]) -> list[dict]:
        replaced = self._replaced()
        out = []
        for p in parts:
            path = p["path"]
            while path in replaced:
                path = replaced[path]
            if path:
                out.append(dict(p, path=path))
        return out

    def _read_parts(self, parts: list[dict]) -> DataFrame:
        spec = self.spec
        parts = self._current_folders(parts)
        plain = [p["path"] for p in parts if p.get("as_of") is None]
        frames = []
        if plain:
            frames.append(read_table(self.spark, plain, HISTORY_SCHEMA))
        for p in parts:
            if p.get("as_of") is None:
                continue
            a = F.lit(int(p["as_of"]))
            raw = self.spark.read.schema(_LOADED_SCHEMA).parquet(p["path"]).where(F.col(OPENED_IN) <= a)
            closed = F.col(CLOSED_IN).isNotNull() & (F.col(CLOSED_IN) <= a)
            if p.get("closed_only"):
                raw = raw.where(closed)
            frames.append(
                raw.withColumn(spec.valid_to, F.when(closed, F.col(spec.valid_to)))
                .withColumn(spec.current, ~closed)
                .select(*spec.history_columns)
            )
        if not frames:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_loaded(self, paths: list[str]) -> DataFrame:
        """Rows of the folders that a load names as its changes, with the loads that opened and
        closed them."""
        paths = [p["path"] for p in self._current_folders([{"path": p} for p in paths])]
        return self.spark.read.schema(_LOADED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], _LOADED_SCHEMA)

    def read(self, commit: Commit | None = None) -> DataFrame:
        """The history as of ``commit`` (default: the latest); empty when nothing is published."""
        commit = commit or self.latest()
        if commit is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self._read_parts(commit.parts)

    def read_current(self, commit: Commit | None = None) -> DataFrame:
        """Only the current rows of ``commit``."""
        commit = commit or self.latest()
        if commit is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        if all(p.get("as_of") is None for p in commit.current_parts):
            return self._read_parts(commit.current_parts)
        return self.read(commit).where(F.col(self.spec.current) == F.lit(True))

    def _write(self, df: DataFrame, tag: str, extra: tuple[str, ...] = ()) -> tuple[list[dict], list[dict]]:
        """Write rows once, current ones apart from the others; returns both folders, if any."""
        path = f"{self.location}/data/{tag}-{uuid.uuid4().hex}"
        state = F.when(F.col(self.spec.current) == F.lit(True), "current").otherwise("closed")
        df.select(*self.spec.history_columns, *extra, state.alias("rows")).write.option("compression", COMPRESSION).partitionBy("rows").parquet(path)
        there = fs.list_names(self.spark, path)
        closed, current = ([{"path": f"{path}/rows={k}", "as_of": None}] if f"rows={k}" in there else [] for k in ("closed", "current"))
        return closed, current

    def _commit(self, commit: Commit) -> Commit:
        fs.mkdirs(self.spark, f"{self.location}/{_COMMITS}")
        tmp = f"{self.location}/{_COMMITS}/.pending-{uuid.uuid4().hex}"
        fs.write_text(self.spark, tmp, commit.to_json())
        if not fs.rename_new(self.spark, tmp, self._marker(commit.version)):
            fs.delete_own(self.spark, tmp)
            raise RuntimeError(f"version {commit.version} was published by another writer")
        return commit

    def _check_base(self, base: Commit | None) -> Commit | None:
        head = self.latest()
        if (head.version if head else 0) != (base.version if base else 0):
            raise RuntimeError("the store moved on since this load read it; single writer expected")
        return head

    def publish_loads(self, changed: DataFrame, base: Commit | None, loads: list[dict], **shared) -> Commit | None:
        """Publish several loads computed in one pass. ``changed`` holds the base's current
        rows after the last load and every version opened, with the load numbers that opened
        (0 for base rows) and closed them. ``loads`` lists, per load to publish, its number
        (``load``), ``mark``, ``max_id``, ``rows``, ``batch``, ``load_id`` and ``counts``;
        ``shared`` holds further fields of the last marker."""
        head = self._check_base(base)
        if not loads:
            return base
        closed, current = self._write(changed, f"{(head.version if head else 0) + 1:08d}", (OPENED_IN, CLOSED_IN))
        for i, ld in enumerate(loads):
            last = i == len(loads) - 1
            head = self._publish_view(head, base, closed, current, ld, last, shared if last else {})
        return head

    def _publish_view(self, head, base, closed, current, ld: dict, last: bool, shared: dict) -> Commit:
        as_of = None if last else int(ld["load"])
        fields = {k: v for k, v in ld.items() if k != "load"}
        changes = {"paths": [p["path"] for p in closed + current], "load": int(ld["load"])}
        commit = Commit(
            version=(head.version if head else 0) + 1,
            closed_parts=[*_carried(base.closed_parts if base else []), *(dict(p, as_of=as_of) for p in closed)],
            current_parts=[dict(p, as_of=as_of) for p in current],
            **{"changes": changes, "seen_id": base.seen_id if base else None, "withdrawn": base.withdrawn if base else [], **fields, **shared},
        )
        return self._commit(commit)

    def replace_loads(self, changed: DataFrame, head: Commit, base: Commit, load: dict, **shared) -> Commit:
        """Publish a history that continues an earlier version ``base`` instead of ``head``: the
        loads between them are undone in the same step."""
        self._check_base(head)
        closed, current = self._write(changed, f"{head.version + 1:08d}", (OPENED_IN, CLOSED_IN))
        return self._publish_view(head, base, closed, current, load, True, {**shared, "changes": None, "rebuilt": True})

    def note(self, head: Commit, **fields) -> Commit:
        """Publish the same rows again with other ``fields`` in their marker."""
        self._check_base(head)
        return self._commit(replace(head, **{"version": head.version + 1, "changes": None, "late": None, "rebuilt": False, "counts": {"current_keys": head.counts.get("current_keys")}, **fields}))

    def replace_all(self, rows: DataFrame, base: Commit | None, mark: _dt.datetime, max_id: int, load_id: str | None = None, **fields) -> Commit:
        """Publish ``rows`` as the whole table: a current-only copy, or a history worked out anew."""
        head = self.latest()
        if load_id is not None and head is not None and head.load_id == load_id:
            return head
        self._check_base(base)
        version = (base.version if base else 0) + 1
        closed, current = self._write(rows, f"{version:08d}")
        return self._commit(Commit(version, closed, current, mark, max_id, load_id=load_id, **{"rows": 0, **fields}))

    def initialise(self, history: DataFrame) -> Commit:
        """Publish a starting history (for example one kept elsewhere) as version 1."""
        return self.latest() or self.publish_whole(history, None, load_id="initial")

    def publish_whole(self, history: DataFrame, base: Commit | None, load_id: str) -> Commit:
        """Publish ``history`` in place of ``base``. It is written once; its mark, greatest id and
        counts come from what was written. Later loads continue after the base's batch."""
        self._check_base(base)
        version = base.version + 1 if base else 1
        closed, current = self._write(history, f"{version:08d}")
        fields = self.summary(self._read_parts(closed + current))
        if base is not None:
            fields |= {"batch": base.batch, "seen_id": base.seen_id, "withdrawn": base.withdrawn, "rebuilt": True, "max_id": max(fields["max_id"], base.max_id)}
        return self._commit(Commit(version, closed, current, load_id=load_id, **fields))

    def summary(self, history: DataFrame) -> dict:
        """A marker's fields that describe a history as a whole, in one pass over it."""
        spec = self.spec
        is_current = F.col(spec.current) == F.lit(True)
        r = history.agg(
            F.coalesce(F.max(spec.sequence), ntz(spec.floor)).alias("mark"),
            F.coalesce(F.max(spec.version_id), F.lit(0)).alias("max_id"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(is_current, F.col(spec.key))).alias("keys"),
        ).first()
        return {"mark": r["mark"], "max_id": int(r["max_id"]), "rows": r["rows"], "counts": {"current_keys": r["keys"]}}

    def late_rows(self) -> DataFrame:
        """Log rows that came too late for the loads published so far."""
        schema = late_schema(self.spec)
        paths = [p["path"] for p in self._current_folders([{"path": c.late} for c in self.commits() if c.late])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def erase(self, keys: DataFrame) -> DataFrame:
        """Take all versions of ``keys`` (one column, named as the key) out of the history and of
        every version published before; returns ids and keys of the rows that the latest held.

        Folders with such rows are written anew, and readers of any version turn to the new ones
        in one step. Removing the old folders is left to whoever keeps the storage.
        """
        spec, head = self.spec, self.latest()
        keys = keys.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
        if head is None:
            return self.read().select(spec.version_id, spec.key)
        erased = self.read(head).join(keys, spec.key, "left_semi").select(spec.version_id, spec.key)
        commits = self.commits()
        rows = {p["path"] for c in commits for p in [*c.parts, *({"path": x} for x in (c.changes or {}).get("paths", []))]}
        aside, new = f"{self.location}/{_ERASED}/{uuid.uuid4().hex}", {}
        for folders, schema in ((rows, _LOADED_SCHEMA), ({c.late for c in commits if c.late}, late_schema(spec))):
            paths = [p["path"] for p in self._current_folders([{"path": f} for f in sorted(folders)])]
            if not paths:
                continue
            folder = F.regexp_extract(F.col("_metadata.file_path"), _FOLDER, 1)
            held = self.spark.read.schema(schema).parquet(*paths)
            touched = [r[0] for r in held.select(spec.key, folder.alias("folder")).join(keys, spec.key, "left_semi").select("folder").distinct().collect()]
            if not touched:
                continue
            named = self.spark.read.schema(schema).parquet(*[f"{self.location}/{t}" for t in touched]).withColumn("part", F.sha1(folder))
            there = f"{aside}/{'late' if schema is not _LOADED_SCHEMA else 'rows'}"
            named.join(keys, spec.key, "left_anti").write.option("compression", COMPRESSION).partitionBy("part").parquet(there)
            written = fs.list_names(self.spark, there)
            for t in touched:
                name = f"part={hashlib.sha1(t.encode()).hexdigest()}"
                new[f"{self.location}/{t}"] = f"{there}/{name}" if name in written else ""
        if new:
            turn = len([n for n in fs.list_names(self.spark, f"{self.location}/{_ERASED}") if n.endswith(".json")])
            fs.write_text(self.spark, f"{aside}.pending", json.dumps(new))
            if not fs.rename_new(self.spark, f"{aside}.pending", f"{self.location}/{_ERASED}/{turn:08d}.json"):
                raise RuntimeError("another erasure of the same history came first")
            left = self.summary(self.read(head))
            self.note(head, rows=left["rows"], counts=left["counts"])
        return erased


def late_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [
            T.StructField(spec.log_id, T.LongType()),
            T.StructField(spec.key, T.StringType()),
            T.StructField(spec.sequence, T.TimestampNTZType()),
            T.StructField(spec.batch, spec.batch_type),
            T.StructField("mark", T.TimestampNTZType()),
            T.StructField("reason", T.StringType()),
        ]
    )
