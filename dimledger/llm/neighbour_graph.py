"""Nearest neighbours through a neighbour graph.

NN-descent: every vector keeps a list of its nearest vectors found so far. It starts with the
nearest in two random groups. Then, round after round, a vector's neighbours, and some of those it
is a neighbour of, are brought together and compared with each other, since neighbours of a
neighbour are likely neighbours, until the lists hardly change. Queries walk the finished graph
greedily, from their nearest known vectors to the neighbours of these, until none is nearer.

Where vectors differ much in length, lie in separate clusters or in many dimensions, such a walk can
end too early. What it finds is therefore a bound: a check over all vectors, block by block, keeps
only those that are at least as near, and puts in what the walk missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.llm.shared import by_group, stored

GRAPH = "node long, ids array<long>, sims array<float>"


@dataclass(frozen=True)
class Descent:
    """List length, size of the random groups at the start, the share of list entries that a
    round must renew for another to follow, and the vectors of one block of the last check."""

    neighbours: int = 32
    group: int = 2048
    renewed: float = 0.001
    block: int = 16_384


def usable(vectors: DataFrame) -> DataFrame:
    """(node, vector) of the rows of ``vectors`` (vec_id, embedding) that can be compared: not
    NULL, not zero, every component finite. An id that occurs twice counts once."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("node"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("node").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).groupBy("node").agg(F.min("vector").alias("vector"))


def _best(ids: np.ndarray, sims: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` most similar distinct ids, ties to the smaller."""
    order = np.lexsort((ids, -sims))
    ids, sims = ids[order], sims[order]
    first = np.sort(np.unique(ids, return_index=True)[1])[:count]
    return ids[first], sims[first]


def _start(count: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in by_group(batches, ["part"]):
            nodes = group["node"].to_numpy()
            v = np.stack([np.frombuffer(x, np.float32) for x in group["single"]])
            sims = v @ v.T
            np.fill_diagonal(sims, -np.inf)
            near = np.argsort(-sims, axis=1)[:, : min(count, len(nodes) - 1)]
            yield pd.DataFrame({"node": nodes, "ids": list(nodes[near]), "sims": list(np.take_along_axis(sims, near, 1))})

    return run


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members of one hub that belong on each other's lists."""
    nodes, found_ids, found_sims = [], [], []
    for group in by_group(batches, ["hub"]):
        ids, least = group["node"].to_numpy(), group["least"].to_numpy()
        v = np.stack([np.frombuffer(x, np.float32) for x in group["single"]])
        sims = v @ v.T
        np.fill_diagonal(sims, -np.inf)
        better = sims > least[:, None]
        for i in np.flatnonzero(better.any(axis=1)):
            nodes.append(ids[i])
            found_ids.append(ids[better[i]])
            found_sims.append(sims[i, better[i]])
        if len(nodes) >= 20_000:
            yield pd.DataFrame({"node": nodes, "ids": found_ids, "sims": found_sims})
            nodes, found_ids, found_sims = [], [], []
    if nodes:
        yield pd.DataFrame({"node": nodes, "ids": found_ids, "sims": found_sims})


def _merge(count: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for group in by_group(batches, ["node"]):
            out.append((group["node"].iloc[0], *_best(np.concatenate(list(group["ids"])), np.concatenate(list(group["sims"])), count)))
            if len(out) >= 5000:
                yield pd.DataFrame(out, columns=["node", "ids", "sims"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["node", "ids", "sims"])

    return run


def neighbour_graph(vectors: DataFrame, how: Descent = Descent()) -> DataFrame:
    """For each row of ``vectors`` (node, vector), its nearest others by inner product.

    Vectors are compared in single precision, after one common factor that brings the greatest
    component to 1 and changes no order.
    """
    greatest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0

    @F.pandas_udf("binary")
    def scaled(vector: pd.Series) -> pd.Series:
        return vector.map(lambda v: (np.asarray(v, float) / greatest).astype(np.float32).tobytes())

    points = stored(vectors.select("node", scaled("vector").alias("single")), "vectors")
    groups = max(1, round(points.count() / how.group))
    # Two groups for each vector, since lists from one grouping would never lead out of it.
    twice = points.withColumn("deal", F.explode(F.array(F.lit(0), F.lit(1))))
    part = F.pmod(F.xxhash64("node", "deal"), F.lit(groups)) * 2 + F.col("deal")
    parted = twice.withColumn("part", part).repartition("part").sortWithinPartitions("part")
    both = parted.mapInPandas(_start(how.neighbours), GRAPH).repartition("node").sortWithinPartitions("node")
    graph = stored(both.mapInPandas(_merge(how.neighbours), GRAPH), "graph")
    entries = points.count() * how.neighbours
    for turn in count():
        near = graph.select(F.col("node").alias("hub"), F.explode("ids").alias("node"))
        # A vector near to very many others meets only about as many of them as its list is long.
        wanted = near.groupBy("node").agg((F.lit(float(how.neighbours)) / F.count("*")).alias("share"))
        chance = F.pmod(F.xxhash64("hub", "node", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        back = near.join(wanted, "node").where(chance < F.col("share")).select(F.col("node").alias("hub"), F.col("hub").alias("node"))
        least = graph.select("node", F.when(F.size("sims") < how.neighbours, F.lit(float("-inf"))).otherwise(F.element_at("sims", -1)).cast("float").alias("least"))
        members = near.unionByName(back).distinct().join(points.join(least, "node"), "node")
        found = members.repartition("hub").sortWithinPartitions("hub").mapInPandas(_compare, GRAPH)
        lists = graph.unionByName(found).repartition("node").sortWithinPartitions("node")
        before, graph = graph.select("node", F.col("ids").alias("old")), stored(lists.mapInPandas(_merge(how.neighbours), GRAPH), "graph")
        renewed = graph.join(before, "node", "left").agg(F.sum(F.size(F.array_except("ids", F.coalesce("old", F.array().cast("array<long>")))))).first()[0]
        if (renewed or 0) <= how.renewed * entries:
            return graph


def _rank(count: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in by_group(batches, ["query"]):
            ids, v = group["node"].to_numpy(), np.stack(list(group["vector"]))
            own = ids == group["query"].iloc[0]
            near, sims = _best(ids[~own], v[~own] @ v[own][0], count)
            yield pd.DataFrame({"query": group["query"].iloc[0], "rank": np.arange(1, len(near) + 1), "node": near, "score": sims})

    return run


def search(vectors: DataFrame, graph: DataFrame, queries: DataFrame, count: int, how: Descent = Descent()) -> DataFrame:
    """The ``count`` nearest vectors found for each of ``queries`` (query: a node of the graph).

    Each step adds the neighbours of the vectors that a query has newly found, scores them on the
    original vectors in double precision, and keeps as many as a list of the graph is long, until
    no query finds a nearer one. Returns query, rank from 1, node and score, ties to the smaller id.
    """
    held = fresh = queries.join(graph, F.col("query") == F.col("node")).select("query", F.explode("ids").alias("node"))
    own = queries.select("query", F.col("query").alias("node"))
    while True:
        reached = fresh.join(graph.select("node", "ids"), "node").select("query", F.explode("ids").alias("node"))
        every = held.unionByName(reached).unionByName(own).distinct()
        scored = every.join(vectors, "node").repartition("query").sortWithinPartitions("query")
        ranked = stored(scored.mapInPandas(_rank(max(count, how.neighbours)), "query long, rank int, node long, score double"), "nearest")
        fresh = stored(ranked.select("query", "node").join(held, ["query", "node"], "left_anti"), "fresh")
        if fresh.isEmpty():
            return ranked.where(F.col("rank") <= count)
        held = ranked.select("query", "node")


def _at_least_as_near(count: int):
    """Each query's ``count`` best vectors of one block, if they reach ``least``; a block's vectors
    come before its queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, ids, held = None, None, None
        for group in by_group(batches, ["block", "part"]):
            vectors, nodes = np.stack(list(group["vector"])), group["node"].to_numpy()
            if group["part"].iloc[0] == 0:
                block, ids, held = group["block"].iloc[0], nodes, vectors
                longest = np.sqrt(np.einsum("ij,ij->i", held, held).max())
            elif group["block"].iloc[0] == block:
                # More than rounding can move a score, so that equal vectors stay equal.
                slack = 1e-12 * longest * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
                least = group["least"].to_numpy() - slack
                found = []
                for at in range(0, len(nodes), 128):
                    sims = vectors[at : at + 128] @ held.T
                    near = sims >= least[at : at + 128, None]
                    for i in np.flatnonzero(near.any(axis=1)):
                        some = np.flatnonzero(near[i] & (ids != nodes[at + i]))
                        if len(some) > count:
                            some = some[sims[i, some] >= np.partition(sims[i, some], -count)[-count] - 2 * slack[at + i]]
                        best, scores = _best(ids[some], (held[some] * vectors[at + i]).sum(axis=1), count)
                        found.append(pd.DataFrame({"query": nodes[at + i], "node": best, "score": scores}))
                if found:
                    yield pd.concat(found)

    return run


def complete(vectors: DataFrame, found: DataFrame, queries: DataFrame, count: int, how: Descent = Descent()) -> DataFrame:
    """The ``count`` nearest of all ``vectors`` for each of ``queries``, given what a search has
    ``found`` for them. Every block of vectors meets all queries, a limited number at a time."""
    blocks = -(-vectors.count() // how.block) or 1
    parts = -(-queries.count() // 1024) or 1
    last = found.where(F.col("rank") == count).select("query", F.col("score").alias("least"))
    asking = queries.join(last, "query", "left").join(vectors, F.col("query") == F.col("node"))
    asking = asking.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), (F.pmod(F.xxhash64("node"), F.lit(parts)) + 1).alias("part"),
        "node", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"),
    )
    dealt = vectors.select(F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).cast("long").alias("part"), "node", "vector", F.lit(0.0).alias("least"))
    met = dealt.unionByName(asking).repartition("block").sortWithinPartitions("block", "part")
    near = met.mapInPandas(_at_least_as_near(count), "query long, node long, score double")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "node")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query", "rank", "node", "score")


def nearest(vectors: DataFrame, every: int, count: int, how: Descent = Descent()) -> DataFrame:
    """Search ``vectors`` (vec_id, embedding) for the rows whose id ``every`` divides."""
    points = stored(usable(vectors), "points")
    queries = points.where(F.col("node") % every == 0).select(F.col("node").alias("query"))
    found = search(points, neighbour_graph(points, how), queries, count, how)
    found = complete(points, found, queries, count, how)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("node").alias("vec_id"), "score")
