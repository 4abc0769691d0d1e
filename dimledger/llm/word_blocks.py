"""Texts as word numbers, so that what belongs to a word is joined once per block of texts.

A block is a stretch of texts read by one task. Its distinct words are listed once, and each
text becomes a row of numbers into that list. A join on the word then moves one row per block
and word instead of one per occurrence, and the texts themselves are not needed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.shared import stored
from dimledger.llm.words import WordTable

BLOCK_CHARS = 16_000_000
SCHEMA = "block long, doc_id long, learn boolean, words binary, number int, word binary, n long"


def _encode(split: Callable[[str], list[bytes]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        table, counts, chars = WordTable(), np.zeros(0, np.int64), 0

        def listed() -> pd.DataFrame:
            rows = pd.DataFrame({"block": block, "number": np.arange(len(table)), "word": list(table), "n": counts})
            return rows.reindex(columns=["block", "doc_id", "learn", "words", "number", "word", "n"])

        for batch in batches:
            out = []
            for doc_id, learn, text in zip(batch["doc_id"], batch["learn"], batch["text"].fillna("")):
                rows = table.rows(split(text))
                if len(table) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(table) + 100_000 - len(counts), np.int64)])
                if learn:
                    np.add.at(counts, rows, 1)
                out.append((block, None if pd.isna(doc_id) else int(doc_id), bool(learn), rows.astype("<u4").tobytes(), None, None, None))
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    counts = counts[: len(table)]
                    yield listed()
                    block, table, counts, chars = block + 1, WordTable(), np.zeros(0, np.int64), 0
            yield pd.DataFrame(out, columns=["block", "doc_id", "learn", "words", "number", "word", "n"])
        counts = counts[: len(table)]
        if len(table):
            yield listed()

    return run


def word_blocks(docs: DataFrame, split: Callable[[str], list[bytes]]) -> tuple[DataFrame, DataFrame]:
    """``docs`` (doc_id, text, learn) as two tables.

    Texts: block, doc_id, learn and words (little-endian 32-bit numbers). Words: block,
    number, word and n, its occurrences in the block's texts marked ``learn``.
    """
    both = stored(docs.select("doc_id", "text", "learn").mapInPandas(_encode(split), SCHEMA), "word-blocks")
    return (
        both.where(F.col("words").isNotNull()).select("block", "doc_id", "learn", "words"),
        both.where(F.col("word").isNotNull()).select(F.col("block").alias("block"), "number", "word", "n"),
    )


def flat(values: pd.Series, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Binary arrays end to end, and how many elements each has."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(values), kind), np.fromiter(map(len, values), np.int64, len(values)) // size
