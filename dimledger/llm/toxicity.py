"""Toxicity scores from a small bidirectional gated recurrent network.

A word enters as its own learned vector (if the training texts hold it often enough) beside the
mean vector of its character trigrams. The network reads overlapping windows of words in both
directions, pools the states by attention and gives each window a log-odds. A text is as toxic
as its worst window. Training follows the same rule: in each pass, the network learns from the
window of every document that it finds worst, since a label marks a whole document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.labelled import FOLDS, labelled_sample
from dimledger.llm.shared import fold
from dimledger.llm.words import WordTable, gather, gram_buckets, slices

WINDOW, HOP = 48, 36
TRIGRAMS, WORD_DIM, CHAR_DIM, STATE = 2048, 12, 8, 12
BATCH = 1024
EDGES = ".,;:!?\"'()[]{}<>*#&%$|-_"


def clean(word: str) -> str:
    return word.lower().strip(EDGES)


def window_grid(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of so many words: each window's first word, its number of words, its text.

    Windows overlap and cover every word; an empty text has one empty window.
    """
    per_text = 1 + np.maximum(0, -(-(lengths - WINDOW) // HOP))
    text = np.repeat(np.arange(len(lengths)), per_text)
    within = gather(np.zeros(len(lengths), np.int64), per_text) * HOP
    first = (np.cumsum(lengths) - lengths)[text] + within
    return first, np.minimum(WINDOW, lengths[text] - within), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """The network's weights, its forward pass and its gradient."""

    def __init__(self, words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "word": (0.1 * rng.standard_normal((words + 1, WORD_DIM))).astype(np.float32),
            "char": (0.3 * rng.standard_normal((TRIGRAMS, CHAR_DIM))).astype(np.float32),
            "out": draw(2 * STATE),
            "bias": np.zeros(1, np.float32),
            "attend": draw(2 * STATE, STATE),
            "score": draw(STATE),
        }
        for way in ("f", "b"):
            self.p |= {f"x{way}": draw(WORD_DIM + CHAR_DIM, 3 * STATE), f"h{way}": draw(STATE, 3 * STATE), f"c{way}": np.zeros(3 * STATE, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, keep: bool):
        """States after each word, read forwards (f) or backwards (b)."""
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        gates, u = x @ self.p[f"x{way}"] + self.p[f"c{way}"], self.p[f"h{way}"]
        h, out, trace = np.zeros((x.shape[1], STATE), np.float32), np.zeros((*x.shape[:2], STATE), np.float32), []
        for t in steps:
            back = h @ u
            zr = sigmoid(gates[t, :, : 2 * STATE] + back[:, : 2 * STATE])
            z, r = zr[:, :STATE], zr[:, STATE:]
            n = np.tanh(gates[t, :, 2 * STATE :] + r * back[:, 2 * STATE :])
            new = n + z * (h - n)
            if keep:
                trace.append((t, h, z, r, n, back[:, 2 * STATE :]))
            h = h + mask[t][:, None] * (new - h)
            out[t] = h
        return out, trace

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Log-odds of each window; x is words x windows x inputs, mask 1 where a word is."""
        ahead, trace_f = self._read(x, mask, "f", keep)
        behind, trace_b = self._read(x, mask, "b", keep)
        states = np.concatenate([ahead, behind], axis=2)
        hidden = np.tanh(states @ self.p["attend"])
        raw = np.where(mask > 0, hidden @ self.p["score"], -1e9)
        weight = np.exp(raw - raw.max(axis=0)) * mask
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        logit = pooled @ self.p["out"] + self.p["bias"][0]
        return logit, (x, mask, trace_f, trace_b, states, hidden, weight, pooled) if keep else None

    def gradient(self, kept, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the inputs, for the loss's slope at each logit."""
        x, mask, trace_f, trace_b, states, hidden, weight, pooled = kept
        p, g = self.p, {}
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_raw = weight * (to_weight - (weight * to_weight).sum(axis=0))
        to_hidden = to_raw[:, :, None] * p["score"] * (1 - hidden**2)
        g["score"] = np.einsum("tb,tbh->h", to_raw, hidden)
        g["attend"] = np.einsum("tbs,tbh->sh", states, to_hidden)
        to_states = weight[:, :, None] * to_pooled + to_hidden @ p["attend"].T
        to_x = np.zeros_like(x)
        for way, trace, part in (("f", trace_f, to_states[:, :, :STATE]), ("b", trace_b, to_states[:, :, STATE:])):
            u, carry = p[f"h{way}"], np.zeros_like(part[0])
            gu, to_gates = np.zeros_like(u), np.zeros((*x.shape[:2], 3 * STATE), np.float32)
            for t, h, z, r, n, back in reversed(trace):
                carry = carry + part[t]
                m = mask[t][:, None]
                to_new = carry * m
                to_n = to_new * (1 - z) * (1 - n**2)
                to_z = to_new * (h - n) * z * (1 - z)
                to_r = to_n * back * r * (1 - r)
                to_back = np.concatenate([to_z, to_r, to_n * r], axis=1)
                to_gates[t] = np.concatenate([to_z, to_r, to_n], axis=1)
                gu += h.T @ to_back
                carry = carry * (1 - m) + to_new * z + to_back @ u.T
            g[f"h{way}"], g[f"c{way}"] = gu, to_gates.sum(axis=(0, 1))
            g[f"x{way}"] = np.einsum("tbx,tbg->xg", x, to_gates)
            to_x += to_gates @ p[f"x{way}"].T
        return g, to_x


class Inputs:
    """Word rows of texts, and the features of each distinct word."""

    def __init__(self, known: dict[str, int]):
        self.known, self.table = known, WordTable()
        self.word = np.zeros(0, np.int64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.grams = np.zeros(0, np.int64)

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [t.split() for t in texts]
        rows = self.table.rows([w for words in split for w in words])
        fresh = [clean(w) for w in self.table.take_fresh()]
        grams, counts = gram_buckets(fresh, 3, TRIGRAMS)
        self.word = np.concatenate([self.word, np.fromiter((self.known.get(w, 0) for w in fresh), np.int64, len(fresh))])
        self.starts = np.concatenate([self.starts, len(self.grams) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.grams = np.concatenate([self.grams, grams])
        return rows, np.fromiter(map(len, split), np.int64, len(split))

    def vectors(self, net: Network, words: np.ndarray) -> np.ndarray:
        """The network's input for each word row; its own vector beside its characters' mean."""
        counts = self.counts[words]
        chars = np.zeros((len(words), CHAR_DIM), np.float32)
        full = counts > 0
        if full.any():
            found = net.p["char"][self.grams[gather(self.starts[words], counts)]]
            chars[full] = np.add.reduceat(found, (np.cumsum(counts) - counts)[full], axis=0) / counts[full][:, None]
        return np.concatenate([net.p["word"][self.word[words]], chars], axis=1)


def lay_out(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of windows, as words x windows, and the mask of those that exist."""
    step = np.arange(max(1, int(size.max(initial=1))))[:, None]
    mask = step < size
    return np.where(mask, first + step, 0), mask.astype(np.float32)


@dataclass
class ToxicityModel:
    net: Network
    known: dict[str, int]
    shift: float = 0.0

    def log_odds(self, inputs: Inputs, vectors: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The worst window's log-odds for each text, and which window that is."""
        first, size, text = window_grid(lengths)
        found = np.empty(len(first), np.float32)
        for at in range(0, len(first), BATCH):
            part = slice(at, at + BATCH)
            place, mask = lay_out(first[part], size[part])
            x = vectors[rows[place]] if len(rows) else np.zeros((*place.shape, WORD_DIM + CHAR_DIM), np.float32)
            found[part] = self.net.forward(x, mask)[0]
        starts = np.searchsorted(text, np.arange(len(lengths)))
        worst = np.maximum.reduceat(found, starts)
        hit = np.flatnonzero(found == worst[text])
        return worst, hit[np.searchsorted(text[hit], np.arange(len(lengths)))]


def train(texts: list[str], labels: list[int], shift: float = 0.0, passes: int = 10, max_words: int = 20_000) -> ToxicityModel:
    """Fit the network to whole texts and their 0/1 labels by Adam."""
    seen = Counter(w for t in texts for w in {clean(w) for w in t.split()})
    common = [w for w, n in seen.most_common(max_words) if n >= 3 and w]
    model = ToxicityModel(Network(len(common)), {w: n + 1 for n, w in enumerate(common)}, shift)
    if len(set(labels)) < 2:
        return model
    net, inputs, rng = model.net, Inputs(model.known), np.random.default_rng(11)
    rows, lengths = inputs.rows(texts)
    first, size, text = window_grid(lengths)
    target = np.array(labels, np.float32)
    starts = np.searchsorted(text, np.arange(len(lengths)))
    counts = np.diff(np.append(starts, len(text)))
    mean, square, step = {k: np.zeros_like(v) for k, v in net.p.items()}, {k: np.zeros_like(v) for k, v in net.p.items()}, 0
    for turn in range(passes):
        if turn < 2:
            chosen = starts + rng.integers(0, counts)
        else:
            chosen = model.log_odds(inputs, inputs.vectors(net, np.arange(len(inputs.table))), rows, lengths)[1]
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            docs = order[at : at + 64]
            place, mask = lay_out(first[chosen[docs]], size[chosen[docs]])
            words, inverse = np.unique(rows[place] if len(rows) else place, return_inverse=True)
            x = inputs.vectors(net, words)[inverse.reshape(place.shape)]
            logit, kept = net.forward(x, mask, keep=True)
            grads, to_x = net.gradient(kept, (sigmoid(logit) - target[docs]) / len(docs))
            to_x *= mask[:, :, None]
            by_word = np.zeros((len(words), x.shape[2]), np.float32)
            np.add.at(by_word, inverse.ravel(), to_x.reshape(-1, x.shape[2]))
            grads["word"], grads["char"] = np.zeros_like(net.p["word"]), np.zeros_like(net.p["char"])
            np.add.at(grads["word"], inputs.word[words], by_word[:, :WORD_DIM])
            n = inputs.counts[words]
            np.add.at(grads["char"], inputs.grams[gather(inputs.starts[words], n)], np.repeat(by_word[:, WORD_DIM:] / np.maximum(n, 1)[:, None], n, axis=0))
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                net.p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)
            net.p["word"][0] = 0  # stands for every word that is not common
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of whole texts; NULL and empty ones score as a window without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        inputs, vectors = Inputs(model.known), np.zeros((0, WORD_DIM + CHAR_DIM), np.float32)
        for batch in batches:
            found = []
            for texts in slices(batch.fillna("")):
                if inputs.table.full():
                    inputs, vectors = Inputs(model.known), vectors[:0]
                rows, lengths = inputs.rows(texts)
                vectors = np.concatenate([vectors, inputs.vectors(model.net, np.arange(len(vectors), len(inputs.table)))])
                found.append(model.log_odds(inputs, vectors, rows, lengths)[0])
            yield pd.Series(sigmoid(np.concatenate(found or [np.zeros(0)]).astype(float) + model.shift))

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 50_000) -> ToxicityModel:
    """A model from at most ``per_class`` documents of each label outside fold 0."""
    sample = labelled_sample(docs, labels, "toxic", per_class, max_chars)
    return train(sample.texts, sample.labels, sample.log_odds_shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text), whole texts read.

    Returns doc_id, held_out (the model never learned from this id), score and predicted.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == 0, F.lit(True))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
