"""Trained models on made-up texts: held-out accuracy, exact word statistics, recall."""

import math
import random
from zlib import crc32

import numpy as np
import pytest
import pandas as pd

from dimledger.llm import attention_lm, neighbour_graph, quality, toxicity


def labelled(spark):
    """Made-up texts; a made-up slur marks the toxic ones, stray signs the bad ones."""
    rng = random.Random(1)
    docs, labels = [], []
    for n in range(500):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(rng.randint(40, 150))]
        toxic, good = n % 4 == 0, n % 3 > 0
        if toxic:
            words[rng.randrange(len(words))] = words[rng.randrange(len(words))] = "snarfbag"
        docs.append((n, " ".join(words if good else [w + "##" for w in words])))
        labels.append((n, int(good), int(toxic)))
    docs += [(1000, None), (1001, ""), (None, "no id")]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_hold_on_texts_they_never_saw(spark):
    docs, labels = labelled(spark)
    for label, scored in (("toxic", toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))), ("quality", quality.score_quality(docs, quality.fit_quality(docs, labels)))):
        rows = scored.join(labels, "doc_id", "left").collect()
        assert len(rows) == 503 and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r[label] is not None]
        assert all(r.held_out == (r.doc_id is None or crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
        assert np.mean([r.predicted == r[label] for r in held]) > 0.9


def test_word_statistics_are_exact(spark, odd_docs, word_tokenizer):
    found = attention_lm.score_texts(odd_docs, word_tokenizer).collect()
    rows = [(r.doc_id, attention_lm.split_words(r.text or "")) for r in odd_docs.collect()]
    learned = [w for i, w in rows if i is not None and crc32(str(i).encode()) % 7 != 2]
    counts, ends = {}, len(learned)
    for w in (w for words in learned for w in words):
        counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    want = sorted((i or 0, len(w) + 1, round(sum(math.log10((counts.get(x, 0) + 1) / (total + distinct + 1)) for x in w) + math.log10((ends + 1) / (total + distinct + 1)), 6)) for i, w in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, round(r.base_score, 6)) for r in found) == want
    assert {r.train_tokens for r in found} == {total} and all(r.score < 0 for r in found)


def random_model(rng):
    """A model from made-up counts of 300 ids after each other."""
    pairs = rng.integers(0, 50, (301, 300))

    def count(before, kinds):
        found = np.zeros((before.max() + 1, kinds.max() + 1))
        np.add.at(found, (before[:, None], kinds[None, :]), pairs)
        return found

    return attention_lm.learn_counts(count, np.arange(301) % 3 == 0)


def test_windows_score_each_id_once():
    rng = np.random.default_rng(0)
    model = random_model(rng)
    net = attention_lm.Attention(model.weights, model.follow, model.rows)
    ids, lengths = rng.integers(0, 300, 131), np.array([1, 0, 30, 100])
    together = attention_lm.text_log10(model, net, ids, lengths)
    apart = [attention_lm.text_log10(model, net, x, np.array([len(x)]))[0] for x in np.split(ids, np.cumsum(lengths)[:-1])]
    assert np.allclose(together, apart, atol=1e-4) and together[1] == 0


def trained(model, texts, turns=1):
    rows = {}
    for turn in range(turns):
        for part in attention_lm._train(model, turn)(iter([pd.DataFrame({"ids": [t.astype("<u2").tobytes() for t in texts]})])):
            rows = dict(zip(part["place"], part["value"]))
            model.weights.reshape(-1, attention_lm.DIM)[list(rows)] = np.stack(list(rows.values()))
    return rows


def untrained(classes):
    """A model without counts: every class and id is as likely as any other."""
    ids, kinds = len(classes), attention_lm.CLASSES
    follow = np.full((1, kinds), -np.log(kinds), np.float32)
    return attention_lm.LanguageModel(attention_lm.Attention.start(ids), follow, np.zeros(ids + 1, int), classes, np.full(ids + 1, kinds), np.zeros((kinds + 1, ids)), np.arange(ids))


def test_probabilities_of_all_next_ids_sum_to_one():
    rng = np.random.default_rng(1)
    model = random_model(rng)
    net = attention_lm.Attention(model.weights, model.follow, model.rows)
    texts = np.stack([np.full(300, 7), np.arange(300)], axis=1)
    lengths = np.full(300, 2)
    both = attention_lm.text_log10(model, net, texts.ravel(), lengths)
    first = attention_lm.text_log10(model, net, np.array([7]), np.array([1]))
    assert abs((10 ** (both - first)).sum() - 1) < 0.01


def test_model_beats_word_counts_on_texts_it_never_saw(spark, word_tokenizer):
    """Made-up texts in one of two made-up languages: only what came before tells which."""
    rng = random.Random(5)
    tongues = [["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(150)] for letters in ("aeiklmn", "oudrstz")]
    docs = [(n, " ".join(rng.choices(tongues[n % 2], k=300))) for n in range(700)]
    found = attention_lm.score_texts(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), word_tokenizer)
    held = [r for r in found.collect() if r.held_out]
    assert len(held) > 50
    assert np.mean([r.score > r.base_score for r in held]) > 0.9


def test_model_tells_apart_ids_of_one_class():
    # Ids 0 and 1 are of one class, but 0 is always followed by 2 and 1 by 3.
    classes = np.array([0, 0, 1, 2])
    model = untrained(classes)
    rng = np.random.default_rng(4)
    trained(model, [np.stack([p := rng.integers(0, 2, 32), p + 2], axis=1).ravel() for _ in range(6400)], turns=2)
    logits, _ = attention_lm.Attention(model.weights, model.follow, model.rows).forward(np.array([[4, 0], [4, 1]]))
    assert logits[0, 1].argmax() == 1 and logits[1, 1].argmax() == 2


def test_few_windows_and_ends_of_texts_are_learned():
    model = untrained(np.arange(50))
    # The second id from the end lies behind the last whole window, and only there.
    text = np.append(np.arange(40) % 20, [48, 49])
    assert 48 in trained(model, [text] * 3, turns=attention_lm.ROUNDS)


def test_neighbours_are_found_from_a_poor_start(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 24)).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbour_graph.nearest(docs, 20, 10, neighbour_graph.Descent(neighbours=12, group=15)).collect()
    sims = vectors @ vectors.T
    np.fill_diagonal(sims, -np.inf)
    best = {q: set(np.argsort(-sims[q])[:10].tolist()) for q in range(0, 3000, 20)}
    assert sum(r.vec_id in best[r.query_id] for r in found) / (10 * len(best)) >= 0.9


@pytest.mark.parametrize("scale", [1, 1e6, 1e-9])
def test_neighbours_reach_nine_tenths_of_brute_force(spark, scale):
    vectors = (np.random.default_rng(2).standard_normal((3000, 24)) * scale).astype(np.float32)
    vectors[100:120] = vectors[0]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3020, [0.0] * 24), (3040, [float("nan")] * 24)]
    how = neighbour_graph.Descent(group=500)
    found = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 20, 10, how).collect()
    sims = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(sims, -np.inf)
    least = {q: np.sort(sims[q])[-10] for q in range(0, 3000, 20)}
    assert {r.query_id for r in found} == set(least)
    near = sum(r.score >= least[r.query_id] - 1e-9 * scale**2 for r in found)
    assert near / (10 * len(least)) >= 0.9
    assert all(abs(r.score - sims[r.query_id, r.vec_id]) < 1e-9 * scale**2 for r in found)


def test_no_near_vector_is_missed_where_the_walk_ends_early(spark, monkeypatch):
    """A made-up walk that stays beside its start, as on vectors without any structure."""
    vectors = np.random.default_rng(4).standard_normal((500, 48))
    vectors[40:60] = vectors[0]  # equal vectors rank by id
    order = {}
    for q in range(0, 500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        order[q] = sorted(((float(-scores[i]), i) for i in range(500) if i != q))
    ended_early = [(q, n + 1, i, -score) for q, near in order.items() if q != 100 for n, (score, i) in enumerate(near[5:15])]
    walk = spark.createDataFrame(ended_early, "query long, rank int, node long, score double")
    monkeypatch.setattr(neighbour_graph, "neighbour_graph", lambda points, how: None)
    monkeypatch.setattr(neighbour_graph, "search", lambda *given: walk)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest(rows, 20, 10, neighbour_graph.Descent(block=90)).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == {(q, n + 1): i for q, near in order.items() for n, (_, i) in enumerate(near[:10])}
