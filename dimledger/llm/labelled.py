"""A bounded, balanced sample of labelled documents to train a classifier on."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.shared import fold

FOLDS = 5


@dataclass
class Sample:
    texts: list[str]
    labels: list[int]
    #: What to add to a log-odds learned on the sample to hold for all labelled rows.
    log_odds_shift: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> Sample:
    """Up to ``per_class`` documents of each label, chosen by a hash of their id.

    Ids of fold 0 and rows without an id are never learned from, nor are texts longer than
    ``max_chars``; both are still scored. An id with several labels counts once, by the
    greater. The classes' shares come from all labelled rows outside fold 0.
    """
    usable = (
        labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), FOLDS) != 0))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).alias("label"))
    )
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    ids = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice per_class rows
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .where(F.length("text") <= max_chars)
        .join(ids, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .orderBy("doc_id")
        .collect()
    )
    found = [sum(r["label"] == k for r in rows) for k in (0, 1)]
    shift = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) - math.log((found[1] + 1) / (found[0] + 1))
    return Sample([r["text"] for r in rows], [int(r["label"]) for r in rows], shift)
