"""Finding all pairs of documents whose word 5-grams overlap by a Jaccard similarity.

Documents with the same set of word n-grams form a class, and only one row per class goes on.
Classes that share a band of MinHash values are compared. The comparison reads the values in
steps and drops a pair as soon as the posterior probability that it reaches the threshold falls
below a tolerance. Pairs that survive are verified on their full n-gram sets.

Pairs never become rows. A bucket of classes is compared inside one task as a matrix, and a
bucket too large for that is split into blocks, with one task for each two blocks. A verified
bucket yields per class its number of links and the least class it is connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from dimledger.llm.components import components
from dimledger.llm.shared import by_group, stored
from dimledger.llm.words import MIX, WordTable, slices

HASHES, BANDS, ROWS, STEP = 128, 20, 4, 16
#: Classes of a bucket that are compared as one block.
BLOCK = 500


@dataclass(frozen=True)
class Similarity:
    """Overlap of word n-grams of length ``words`` that counts as a link. ``tolerance`` is the
    posterior probability below which a pair is given up."""

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5

    def least_matches(self) -> list[tuple[int, int]]:
        """After so many MinHash values, the fewest matches with which a pair goes on."""
        rule, t = [], self.threshold
        for n in range(STEP, HASHES + 1, STEP):
            chance, m = 0.0, -1
            while chance < self.tolerance:  # P(similarity >= t | m of n match), uniform prior
                m += 1
                chance = sum(comb(n + 1, i) * t**i * (1 - t) ** (n + 1 - i) for i in range(m + 1))
            rule.append((n, m))
        return rule


class Shingler:
    """Sorted sets of hashed word n-grams; a shorter text is one n-gram of all its words."""

    def __init__(self, words: int):
        self.words = words
        self.reset()

    def reset(self) -> None:
        self.table, self.hashes = WordTable(), np.zeros(0, np.uint64)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        if self.table.full():
            self.reset()
        rows = [self.table.rows(t.lower().split()) for t in texts]
        fresh = [xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in self.table.take_fresh()]
        self.hashes = np.concatenate([self.hashes, np.array(fresh, np.uint64)])
        return [self._set(self.hashes[r]) for r in rows]

    def _set(self, words: np.ndarray) -> np.ndarray:
        size = min(self.words, len(words))
        if not size:
            return words
        value = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            value = (value ^ words[k : len(words) - size + 1 + k]) * MIX
            value ^= value >> np.uint64(32)
        return np.unique(value)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of the MinHash values of each set, which must not be empty."""
    factors = np.random.default_rng(1).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint16)
    for k, factor in enumerate(factors):
        mixed = every * factor
        out[:, k] = (np.minimum.reduceat(mixed ^ (mixed >> np.uint64(31)), starts) >> np.uint64(8)).astype(np.uint16)
    return out


def _features(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            sets, marks = [], []
            for texts in slices(batch["text"].fillna("")):
                found = shingler.sets(texts)
                sets += [np.frombuffer(xxh3_128_digest(s.tobytes()), "<i8") for s in found]
                full = [s for s in found if len(s)]
                values = iter(signatures(full) if full else ())
                marks += [next(values).tobytes() if len(s) else None for s in found]
            halves = np.array(sets).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "node": halves[:, 0], "check": halves[:, 1], "signature": marks})

    return run


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        values = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, HASHES)[:, : BANDS * ROWS]
        keys = np.ascontiguousarray(values).view(np.uint64).reshape(-1, BANDS)
        band = np.arange(BANDS)
        keys = (keys ^ (band.astype(np.uint64) + np.uint64(1)) * MIX) * MIX
        yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), BANDS), "band": np.tile(band, len(batch)), "bucket": keys.view(np.int64).ravel()})


GROUP = ["bucket", "low", "high"]


def _survivors(rule: list[tuple[int, int]]):
    """Per class of a bucket, the classes after it that it may be linked with."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, rows = [], 0
        for group in by_group(batches, GROUP):
            if len(group) < 2:
                continue
            marks = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, HASHES)
            nodes, block = group["node"].to_numpy(), group["block"].to_numpy()
            band, low, high = (int(group[c].iloc[0]) for c in ("band", "low", "high"))
            found: dict[int, list[int]] = {}
            for i in range(len(nodes) - 1):
                others = np.arange(i + 1, len(nodes))
                if low != high:  # pairs within one block are compared where it meets itself
                    others = others[block[others] != block[i]]
                done, matches = 0, np.zeros(len(others), np.int64)
                for n, least in rule:
                    matches += (marks[others, done:n] == marks[i, done:n]).sum(axis=1)
                    stay = matches >= least
                    others, matches, done = others[stay], matches[stay], n
                    if not len(others):
                        break
                if len(others) and band:  # a pair is handled in the first band it shares
                    same = (marks[others, : band * ROWS] == marks[i, : band * ROWS]).reshape(len(others), band, ROWS)
                    others = others[~same.all(axis=2).any(axis=1)]
                if len(others):
                    found[i] = others.tolist()
            for i in sorted({*found, *(j for x in found.values() for j in x)}):
                out.append((group["bucket"].iloc[0], low, high, nodes[i], nodes[found.get(i, [])].tolist()))
            if len(out) >= 5000:
                yield pd.DataFrame(out, columns=[*GROUP, "node", "others"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=[*GROUP, "node", "others"])

    return run


def _verified(threshold: float):
    """Exact similarities within each bucket: links of each class, and whom it hangs on."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for group in by_group(batches, GROUP):
            nodes = group["node"].tolist()
            sets = {n: np.frombuffer(s, np.uint64) for n, s in zip(nodes, group["shingles"])}
            copies = dict(zip(nodes, group["copies"].tolist()))
            links, root = dict.fromkeys(nodes, 0), {n: n for n in nodes}

            def top(n: int) -> int:
                while root[n] != n:
                    root[n] = n = root[root[n]]
                return n

            for a, others in zip(nodes, group["others"]):
                for b in others:
                    small, large = sorted((sets[a], sets[b]), key=len)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    both = int((large[at] == small).sum())
                    if both >= threshold * (len(small) + len(large) - both) - 1e-9:
                        links[a] += copies[b]
                        links[b] += copies[a]
                        x, y = top(a), top(b)
                        root[max(x, y)] = min(x, y)
            out += [(n, links[n], top(n)) for n in nodes if links[n]]
            if len(out) >= 5000:
                yield pd.DataFrame(out, columns=["node", "links", "root"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["node", "links", "root"])

    return run


def _shingle_sets(words: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [s.tobytes() for texts in slices(batch["text"].fillna("")) for s in shingler.sets(texts)]
            yield pd.DataFrame({"node": [int.from_bytes(xxh3_128_digest(s)[:8], "little", signed=True) for s in sets], "shingles": sets})

    return run


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Link ``docs`` (columns doc_id and text) whose n-gram sets reach the similarity.

    One row per doc_id and distinct n-gram set: doc_id, class_id (the least doc_id among all
    documents connected by links), copy_id (the least doc_id with exactly this set) and n_links
    (how many other documents are linked directly). Case and white space do not count. Texts
    without words, NULL among them, are copies of each other. Rows repeated under one id and
    text are one document; rows without an id are left out.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = stored(rows.mapInPandas(_features(similarity.words), "doc_id long, node long, check long, signature binary"), "signatures")
    members = features.select("doc_id", "node", "check").distinct()
    classes = members.groupBy("node", "check").agg(F.min("doc_id").alias("copy_id"), F.count("*").alias("copies"))
    one = features.join(classes.select("node", "copies", F.col("copy_id").alias("doc_id")), ["node", "doc_id"]).where("signature is not null")
    one = stored(one.select("node", "doc_id", "copies", "signature").dropDuplicates(["node"]), "classes")

    keys = one.select("node", "signature").mapInPandas(_bands, "node long, band int, bucket long")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = keys.join(shared, "bucket").withColumn("parts", parts).withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = meets.select("node", "band", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = groups.join(one.select("node", "signature"), "node").repartition(*GROUP).sortWithinPartitions(*GROUP, "node")
    found = compared.mapInPandas(_survivors(similarity.least_matches()), "bucket long, low int, high int, node long, others array<long>")
    found = stored(found, "candidates")

    texts = one.join(found.select("node").distinct(), "node", "left_semi").select("doc_id")
    needed = rows.join(texts, "doc_id", "left_semi").select("text")
    sets = needed.mapInPandas(_shingle_sets(similarity.words), "node long, shingles binary").dropDuplicates(["node"])
    whole = found.join(sets, "node").join(one.select("node", "copies"), "node").repartition(*GROUP).sortWithinPartitions(*GROUP, "node")
    linked = stored(whole.mapInPandas(_verified(similarity.threshold), "node long, links long, root long"), "verified")

    roots = components(linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = stored(known, "similar")
    least = known.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    labelled = known.join(least, "root").select("node", "check", "copy_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return members.join(labelled, ["node", "check"]).select("doc_id", "class_id", "copy_id", "n_links")


def one_of_each_group(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``docs`` without the near-duplicates of a document that stays, the one of least doc_id.

    Rows without an id stay.
    """
    dropped = near_duplicates(docs, similarity).groupBy("doc_id").agg(F.min("class_id").alias("least")).where("doc_id <> least")
    return docs.alias("all_docs").join(dropped.alias("dropped"), F.col("all_docs.doc_id") == F.col("dropped.doc_id"), "left_anti")
