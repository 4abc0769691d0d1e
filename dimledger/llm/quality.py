"""Text quality from supervised subword embeddings.

Every word and every character n-gram of it is hashed to a learned vector. A text is the mean
of its vectors, and a softmax over two classes reads the mean. Once trained, each word adds a
fixed amount to the log-odds, so scoring looks up one number per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.labelled import FOLDS, labelled_sample
from dimledger.llm.shared import fold
from dimledger.llm.words import WordTable, gram_buckets, slices, sums_by_text

BUCKETS, DIM = 1 << 16, 8
SIZES = (1, 2, 3)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character n-grams, and which word each belongs to."""
    parts = [gram_buckets(words, size, BUCKETS) for size in (0, *SIZES)]
    numbers = np.arange(len(words))
    return np.concatenate([b for b, _ in parts]), np.concatenate([np.repeat(numbers, n) for _, n in parts])


@dataclass
class QualityModel:
    #: What one occurrence of a bucket adds before the division by their number, and the rest.
    weights: np.ndarray
    bias: float


def train(texts: list[str], labels: list[int], shift: float = 0.0, passes: int = 8, rate: float = 0.5) -> QualityModel:
    """Fit by stochastic gradient descent, one text at a time."""
    rng = np.random.default_rng(5)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (BUCKETS, DIM)).astype(np.float32)
    top, bias = np.zeros((DIM, 2), np.float32), np.zeros(2, np.float32)
    features = []
    for text in texts:
        buckets, counts = np.unique(subwords(text.split())[0], return_counts=True)
        features.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, done = passes * len(texts), 0
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            now = rate * (1 - done / steps)
            done += 1
            buckets, share = features[i]
            mean = share @ vectors[buckets]
            raw = mean @ top + bias
            p = np.exp(raw - raw.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            # Shares are small, so the vectors take larger steps than the softmax.
            vectors[buckets] -= (now * 20) * share[:, None] * (top @ error)
            top -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
    return QualityModel(vectors @ (top[:, 1] - top[:, 0]), float(bias[1] - bias[0]) + shift)


def _score(model: QualityModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, values = WordTable(), np.zeros((0, 2))
        for batch in batches:
            found = []
            for texts in slices(batch["text"].fillna("")):
                if table.full():
                    table, values = WordTable(), values[:0]
                split = [t.split() for t in texts]
                rows = table.rows([w for words in split for w in words])
                fresh = table.take_fresh()
                buckets, word = subwords(fresh)
                sums = np.bincount(word, model.weights[buckets], len(fresh))
                values = np.concatenate([values, np.stack([sums, np.bincount(word, minlength=len(fresh))], axis=1)])
                sums = sums_by_text(values[rows], np.fromiter(map(len, split), np.int64, len(split)))
                found.append(sums[:, 0] / np.maximum(sums[:, 1], 1))
            odds = np.concatenate(found or [np.zeros(0)]) + model.bias
            yield batch.drop(columns="text").assign(score=1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 50_000) -> QualityModel:
    """A model from at most ``per_class`` documents of each label outside fold 0."""
    sample = labelled_sample(docs, labels, "quality", per_class, max_chars)
    return train(sample.texts, sample.labels, sample.log_odds_shift)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text), whole texts read.

    Returns doc_id, held_out (the model never learned from this id), score from 0 to 1 and
    predicted. NULL and empty texts get the score of the classes' shares alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(fold(F.col("doc_id"), FOLDS) == 0, F.lit(True)).alias("held_out"))
    scored = rows.mapInPandas(_score(model), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
