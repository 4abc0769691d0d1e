"""Targets against a plain loop; samples against their targets and expected frequencies."""

import re
from collections import defaultdict

from dimledger.llm.source_mix import mix_sources


def plain_targets(rows, weights, most):
    """Share all words by weight; while a source is above its most, fix it and share the rest."""
    sizes = defaultdict(int)
    for source, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_weight = sum(w for s, w in weight.items() if s not in fixed)
        shares = {s: fixed.get(s, rest * weight[s] / max(open_weight, 1e-9)) for s in order}
        above = [s for s in order if s not in fixed and shares[s] > most * sizes[s]]
        if not above:
            return sizes, shares
        fixed |= {s: most * sizes[s] for s in above}


def made_up(spark, count=3000):
    # Sources of very different sizes; lengths from one word to thousands.
    names = ["b", "a", "é", None, "", "𝄞", "z"]
    rows = []
    for i in range(count):
        source = names[0] if i % 3 else names[i // 3 % 7]
        rows.append((i, source, "w " * (1 + (i * 7919) % 60 if i % 50 else 3000 + i), float(1 + i % 2)))
    rows += [(None, "a", None, 1.0), (None, "a", "no id", 1.0), (7, "z", "repeated row", 1.0), (7, "z", "repeated row", 1.0), (8, "tiny", "one", 1.0), (9, "no words", " \t\n", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, value double")


def test_targets_and_taken_words(spark):
    docs = made_up(spark).withColumnRenamed("value", "target.x")
    sizes, targets = plain_targets([(r["source"], r["text"]) for r in docs.collect()], (5, 2, 1), 3)
    mixed = mix_sources(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    assert sorted({(r["source_size"], round(r["target"], 3)) for r in rows}) == sorted({(sizes[s], round(t, 3)) for s, t in targets.items()})
    taken = defaultdict(int)
    for r in rows:
        assert r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(words - target) <= max(3, 0.002 * target) for (_, target), words in taken.items()), taken
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_worth_sets_how_often_documents_are_taken(spark):
    docs = made_up(spark).where("text like 'w%' and length(text) < 200")
    worth = {r["doc_id"]: r["value"] for r in docs.collect()}
    copies = defaultdict(list)
    for seed in range(3):
        for r in mix_sources(docs, weights=(1, 1), max_copies=4, worth="value", seed=seed).collect():
            copies[round(r["target"]), worth[r["doc_id"]]].append((r["copies"] * r["size"], r["size"]))
    for target in {t for t, _ in copies}:
        once, twice = ([sum(x) for x in zip(*copies[target, w])] for w in (1.0, 2.0))
        rates = once[0] / once[1], twice[0] / twice[1]
        assert abs(rates[1] - min(4, 2 * rates[0])) < 0.1 * rates[1] + 0.05 or rates[1] > 3.9, (target, rates)


def test_single_documents_and_empty_table(spark):
    docs = made_up(spark)
    assert mix_sources(docs.limit(0)).count() == 0
    assert [tuple(r) for r in mix_sources(docs.where("doc_id = 8 and source = 'tiny'")).collect()] == [(8, 1, 1, 1.0, 1, 1)]
    assert [r["taken"] for r in mix_sources(docs.where("source = 'no words'")).collect()] == [0]
