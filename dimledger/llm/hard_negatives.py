"""Hard negatives: vectors of another label that are nearly as near to an anchor as its positives.

All vectors are indexed by a hyperplane tree whose split points come from a sample and whose
distance ranges come from every row. Queries first visit a few promising leaves. What they find
there bounds what else could count, and they then visit every leaf that the tree cannot rule out.
Leaves are cut into parts of limited size, and each part meets its queries in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.llm.hyperplane_tree import HyperplaneTree
from dimledger.llm.shared import stored

#: Every score is above and below these.
LEAST, MOST = -(1 << 63), (1 << 63) - 1
QUERY = "query long, task long, label int, vector binary, low long, high long"
FOUND = "query long, task long, node long, score long"
#: Visits that a task hands over at once.
VISITS = 10_000


@dataclass(frozen=True)
class TreeSize:
    """Rows that split points are chosen from, rows of a leaf and of one part of it, leaves that a
    query visits first, and the fewest sampled rows of a leaf, which bounds the tree."""

    sample: int = 16_384
    leaf: int = 1024
    part: int = 8192
    first: int = 4
    sampled: int = 32


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(node, label, vector) of ``rows`` (vec_id, label, embedding): each component times ``scale``,
    rounded down. Rows without an id, label or vector, or with a component that is NULL or not
    finite, are left out. A repeated id counts once, shorter vectors end in zeros."""
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    once = kept.groupBy(F.col("vec_id").cast("long").alias("node")).agg(F.min(F.struct(F.col("label").cast("int").alias("label"), components.alias("vector"))).alias("r"))
    once = stored(once.select("node", "r.label", "r.vector"), "labelled-vectors")
    size = once.agg(F.max(F.size("vector"))).first()[0] or 0

    @F.pandas_udf("binary")
    def floored(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.pad(np.floor(scale * np.asarray(v, float)), (0, size - len(v))).tobytes())

    return stored(once.withColumn("vector", floored("vector")), "integer-vectors")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), float).reshape(len(vectors), -1)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held at the limits of 64 bits."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 1 << 53:
        whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
        return np.clip(whole[0] @ whole[1].T, LEAST + 1, MOST).astype(np.int64)
    return (a @ b.T).astype(np.int64)


@dataclass
class TreeIndex:
    tree: HyperplaneTree
    rows: DataFrame  # place (leaf and part), node, label, vector
    parts: np.ndarray  # number of parts of each leaf


def _place(tree: HyperplaneTree):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.place(_matrix(batch["vector"])))[["leaf", "node", "label", "vector"]]

    return run


def _ranges(tree: HyperplaneTree):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tree.place(_matrix(batch["vector"]))
        at = np.flatnonzero(tree.high.ravel() >= 0)
        yield pd.DataFrame({"at": at, "low": tree.low.ravel()[at], "high": tree.high.ravel()[at]})

    return run


def build_index(points: DataFrame, how: TreeSize = TreeSize()) -> TreeIndex:
    """Index every row of ``points`` (node, label, vector)."""

    @F.pandas_udf("double")
    def squared_length(vectors: pd.Series) -> pd.Series:
        m = _matrix(vectors)
        return pd.Series(np.einsum("ij,ij->i", m, m))

    total = points.agg(F.count("*").alias("rows"), F.max(squared_length("vector")).alias("longest")).first()
    sample = points.orderBy(F.xxhash64("node"), "node").limit(how.sample).select("vector").toPandas()
    vectors = _matrix(sample["vector"]) if len(sample) else np.zeros((0, 1))
    leaf_rows = max(how.sampled, int(how.leaf * len(sample) / max(1, total["rows"])))
    tree = HyperplaneTree.fit(vectors, np.sqrt(total["longest"] or 0.0), leaf_rows)
    # One row per pair of sibling subtrees and one per leaf: the sample bounds both.
    for r in points.mapInPandas(_ranges(tree), "at long, low double, high double").groupBy("at").agg(F.min("low"), F.max("high")).collect():
        tree.low.ravel()[r[0]], tree.high.ravel()[r[0]] = r[1], r[2]
    placed = stored(points.mapInPandas(_place(tree), "leaf long, node long, label int, vector binary"), "placed-vectors")
    parts = np.ones(len(tree.centres), np.int64)
    for r in placed.groupBy("leaf").count().collect():
        parts[r[0]] = -(-r[1] // how.part)
    part = F.pmod(F.xxhash64("node"), F.element_at(F.array(*[F.lit(int(n)) for n in parts]), (F.col("leaf") + 1).cast("int")))
    return TreeIndex(tree, placed.select(((F.col("leaf") * (1 << 32)) + part).alias("place"), "node", "label", "vector"), parts)


def _visits(tree: HyperplaneTree, parts: np.ndarray, first: int, later: bool):
    """Queries beside each place they visit: a few leaves at first, all other possible ones later."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                queries, high = _matrix(rows["vector"]), rows["high"].to_numpy(float)
                leaves = tree.promising(queries, rows["first_high"].to_numpy(float), first)
                if later:
                    leaves = tree.surviving(queries, rows["low"].to_numpy(float), high) & ~leaves
                query, leaf = np.nonzero(leaves)
                query, leaf = np.repeat(query, parts[leaf]), np.repeat(leaf, parts[leaf])
                part = np.arange(len(leaf)) - np.searchsorted(query * len(parts) + leaf, query * len(parts) + leaf)
                place, rows = (leaf << 32) + part, rows.drop(columns="first_high")
                # Each visit carries the query's vector, so a task hands over a limited number at a time.
                for start in range(0, len(place), VISITS):
                    yield rows.iloc[query[start : start + VISITS]].assign(place=place[start : start + VISITS])

    return run


def _compare(count: int, same_label: bool):
    """Each query's ``count`` best vectors of one place; a place's vectors come before its queries."""

    def best(vectors: pd.DataFrame, matrix: np.ndarray, queries: pd.DataFrame) -> pd.DataFrame:
        nodes, found = vectors["node"].to_numpy(), scores(_matrix(queries["vector"]), matrix)
        fits = (queries["label"].to_numpy()[:, None] == vectors["label"].to_numpy()) == same_label
        fits &= queries["query"].to_numpy()[:, None] != nodes
        fits &= (found >= queries["low"].to_numpy()[:, None]) & (found <= queries["high"].to_numpy()[:, None])
        found = np.where(fits, found, LEAST)
        if len(nodes) > count:
            fits &= found >= np.partition(found, len(nodes) - count, axis=1)[:, len(nodes) - count, None]
        query, node = np.nonzero(fits)
        order = np.lexsort((nodes[node], -found[query, node], query))
        query, node = query[order], node[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < count
        query, node = query[kept], node[kept]
        return pd.DataFrame({"query": queries["query"].to_numpy()[query], "task": queries["task"].to_numpy()[query], "node": nodes[node], "score": found[query, node]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, matrix = None, [], None
        for batch in batches:
            keys = batch["place"].to_numpy() * 2 + batch["asks"].to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                rows = batch.iloc[a:b]
                if rows["place"].iloc[0] != place:
                    place, held, matrix = rows["place"].iloc[0], [], None
                if not rows["asks"].iloc[0]:
                    held.append(rows)
                elif held:
                    if matrix is None:
                        held = [pd.concat(held)]
                        matrix = _matrix(held[0]["vector"])
                    for at in range(0, len(rows), 256):
                        yield best(held[0], matrix, rows.iloc[at : at + 256])

    return run


def _top(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query", "task").orderBy(F.col("score").desc(), "node")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def search(index: TreeIndex, queries: DataFrame, count: int, same_label: bool, how: TreeSize = TreeSize()) -> DataFrame:
    """For each of ``queries`` (query, task, label, vector, low, high), the ``count`` best other
    vectors, of the same or of another label, that score from ``low`` to ``high``: query, task,
    rank from 1, node and score, ties to the smaller node. Exact."""

    def visited(asking: DataFrame, later: bool) -> DataFrame:
        visits = asking.mapInPandas(_visits(index.tree, index.parts, how.first, later), f"{QUERY}, place long")
        none = [F.lit(None).cast("long").alias(c) for c in ("query", "task", "low", "high")]
        vectors = index.rows.select("place", F.lit(0).alias("asks"), "node", "label", "vector", *none)
        asks = visits.select("place", F.lit(1).alias("asks"), F.lit(None).cast("long").alias("node"), "label", "vector", "query", "task", "low", "high")
        return vectors.unionByName(asks).repartition("place").sortWithinPartitions("place", "asks").mapInPandas(_compare(count, same_label), FOUND)

    queries = queries.withColumn("first_high", F.col("high"))
    first = stored(_top(visited(queries, later=False), count), "first-found")
    # Whoever has found enough looks only for what is at least as good.
    least = first.where(F.col("rank") == count).select("query", "task", F.col("score").alias("least"))
    asking = queries.join(least, ["query", "task"], "left").withColumn("low", F.greatest("low", F.coalesce("least", "low"))).drop("least")
    return _top(first.drop("rank").unionByName(visited(asking, later=True)), count)


def hard_negatives(points: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), how: TreeSize = TreeSize()) -> DataFrame:
    """Mine ``points`` (node, label, vector of whole numbers) for each row where ``anchors`` holds.

    An anchor's positives are its best ``positives`` other rows of the same label by inner product.
    For each, the best ``negatives`` rows of other labels are returned whose score is within
    ``window`` per cent of the positive's. Ties go to the smaller id; a positive with a score below
    zero has no window and no negatives. Scores outside 64 bits are held at its limits.
    """
    index = build_index(points, how)
    asking = stored(points.where(anchors).select(F.col("node").alias("query"), "label", "vector"), "anchors")
    every = asking.select("query", F.lit(0).cast("long").alias("task"), "label", "vector", F.lit(LEAST + 1).alias("low"), F.lit(MOST).alias("high"))
    near = stored(search(index, every, positives, True, how).select("query", F.col("node").alias("task"), F.col("score").alias("positive_score")), "positives")
    share = [F.col("positive_score").cast("decimal(20,0)") * p / 100 for p in window]
    windows = near.where("positive_score >= 0").join(asking, "query")
    windows = windows.select("query", "task", "label", "vector", F.ceil(share[0]).cast("long").alias("low"), F.floor(share[1]).cast("long").alias("high"))
    found = search(index, windows, negatives, False, how).join(near, ["query", "task"])
    return found.select(
        F.col("query").alias("anchor_id"), F.col("task").alias("positive_id"), "rank", F.col("node").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
