"""Mined negatives against a plain loop over all rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dimledger.llm.hard_negatives import LEAST, MOST, VISITS, TreeSize, _visits, hard_negatives, integer_vectors
from dimledger.llm.hyperplane_tree import HyperplaneTree

SMALL = TreeSize(sample=300, leaf=40, part=64, first=2, sampled=8)


def plain(rows, every, positives=5, negatives=10):
    usable = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = (label, [math.floor(256 * x) for x in v])
    out = []
    for a, (label, v) in usable.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:positives]:
            fit = [i for i in order if usable[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(fit[:negatives])]
    return sorted(out)


def made_up(count, scale=1.0):
    """Clustered vectors of very different lengths, many exact copies, and unusable rows."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = []
    for i in range(count):
        v = centres[i % 6] * (1 + i % 3) + draw.normal(size=8) * 0.3 if i % 4 else centres[0]
        rows.append((i, int(i % 5), [float(x) for x in np.float32(v * scale)]))
    nan, inf = float("nan"), float("inf")
    return [*rows, (900, None, [1.0] * 8), (1000, 1, None), (1100, 1, [nan] * 8), (1200, 1, [inf] * 8), (1300, 2, [None] * 8), (1400, 2, [0.0] * 8), (None, 1, [1.0] * 8), (1500, 0, [3.0, 1.0]), (1600, 0, [])]


def mined(spark, rows, how=SMALL):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, `node.query` string")
    return sorted(map(tuple, hard_negatives(integer_vectors(table), F.col("node") % 20 == 0, how=how).collect()))


def test_equals_a_plain_loop(spark):
    rows = made_up(700)
    assert mined(spark, rows) == plain(rows, 20)
    huge = made_up(150, scale=1e6)
    assert mined(spark, huge) == plain(huge, 20)


def test_repeated_ids_count_once_and_empty_table(spark):
    rows = made_up(60)
    assert mined(spark, rows + rows) == plain(rows, 20)
    assert mined(spark, rows[:0]) == []


def test_tree_rules_out_subtrees_but_never_a_result():
    draw = np.random.default_rng(1)
    v = np.floor(draw.normal(size=(20, 6))[draw.integers(0, 20, 4000)] * 3000 + draw.normal(size=(4000, 6)) * 100)
    tree = HyperplaneTree.fit(v[:1000], np.sqrt((v**2).sum(axis=1).max()), 50)
    leaf = tree.place(v)
    s = v[:100] @ v.T
    high = np.quantile(s, 0.99, axis=1)
    low = high - 100_000
    alive = tree.surviving(v[:100], low, high)
    inside = (s >= low[:, None]) & (s <= high[:, None])
    assert alive[np.arange(100)[:, None], leaf[None, :]][inside].all()
    assert alive.mean() < 0.5


def test_visits_are_handed_over_a_limited_number_at_a_time():
    v = np.floor(np.random.default_rng(3).normal(size=(900, 16)) * 256)
    tree = HyperplaneTree.fit(v, np.sqrt((v**2).sum(axis=1).max()), 20)
    tree.place(v)
    queries = pd.DataFrame({"query": range(900), "vector": [x.tobytes() for x in v], "low": LEAST + 1, "high": MOST, "first_high": MOST})
    parts = np.full(len(tree.centres), 2)
    handed = list(_visits(tree, parts, 2, True)(iter([queries])))
    assert sum(map(len, handed)) == 900 * (len(parts) - 2) * 2 > VISITS
    assert max(map(len, handed)) <= VISITS
    assert not pd.concat(handed).duplicated(["query", "place"]).any()
