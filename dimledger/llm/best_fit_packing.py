"""Packing documents into training sequences by vector best-fit.

Each sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are placed in order of falling length. Among the open sequences with
room under every capacity, the one with the smallest weighted norm of what would remain, or the
largest weighted dot product of the piece's needs and the room left, takes the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.shared import stored
from dimledger.llm.words import encoder


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. The defaults for documents and attention cost are what a full
    sequence of tokens can reach at most, so only a smaller value binds."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choose: str = "norm"


#: Pieces and tokens that one task packs together. More fill sequences hardly better.
GROUP_PIECES, GROUP_TOKENS = 10_000, 5_000_000
#: Sequences filled less than this are packed again, together with those of other tasks.
WELL_FILLED = 0.98
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, filled boolean"


def pack(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; sequences are numbered from 0."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / (full if capacity.choose == "norm" else full * full)
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, number = np.zeros((1024, 3)), np.zeros(1024, np.int64)
    used = made = 0
    smallest = int(lengths.min()) if len(lengths) else 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:used] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if capacity.choose == "norm":
                best = fits[np.argmin((np.square(left[fits] * weights)).sum(axis=1))]
            else:
                best = fits[np.argmax(room[fits] @ (need * weights))]
        else:
            if used == len(room):
                room, number = np.concatenate([room, np.zeros_like(room)]), np.concatenate([number, np.zeros_like(number)])
            best, used = used, used + 1
            room[best], number[best], made = full, made, made + 1
        sequence[i], offset[i] = number[best], capacity.tokens - int(room[best, 0])
        room[best] -= need
        if room[best, 0] < smallest or room[best, 1] < 1:  # nothing fits any more
            used -= 1
            room[best], number[best] = room[used], number[used]
    return sequence, offset


def _placed(pieces: pd.DataFrame, capacity: Capacity, first: int) -> tuple[pd.DataFrame, int]:
    sequence, offset = pack(pieces["length"].to_numpy(), capacity)
    filled = np.bincount(sequence, pieces["length"]) >= WELL_FILLED * capacity.tokens
    return pieces.assign(sequence_id=first + sequence, offset=offset, filled=filled[sequence]), first + len(filled)


def _first_number(repack: int) -> int:
    """Sequence numbers start apart in every task and round."""
    from pyspark import TaskContext

    return (repack << 62) + (TaskContext.get().partitionId() << 32)


def _cut_and_pack(tokenizer: str, end_id: int, capacity: Capacity):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, number = encoder(tokenizer), _first_number(0)
        rows, tokens = [], 0
        columns = ["doc_id", "piece", "start", "length", "ids"]

        def flush():
            nonlocal number
            pieces = pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
            out, number = _placed(pieces, capacity, number)
            return out

        for batch in batches:
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, found in zip(doc_ids, words.encode(batch["text"].fillna(""))):
                ids = np.append(found, end_id).astype("<u4")
                for n, at in enumerate(range(0, len(ids), capacity.tokens)):
                    part = ids[at : at + capacity.tokens]
                    rows.append((doc_id, n, at, len(part), part.tobytes()))
                tokens += len(ids)
                if len(rows) >= GROUP_PIECES or tokens >= GROUP_TOKENS:
                    yield flush()
                    rows, tokens = [], 0
        if rows:
            yield flush()

    return run


def _pack_again(capacity: Capacity):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, size = _first_number(1), [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= GROUP_PIECES:
                out, number = _placed(pd.concat(waiting, ignore_index=True), capacity, number)
                yield out
                waiting, size = [], 0
        if waiting:
            yield _placed(pd.concat(waiting, ignore_index=True), capacity, number)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Pack all ``docs`` (columns doc_id and text) into sequences.

    A document is its token ids and ``end_id``; only one longer than a sequence is cut. One row
    per piece: doc_id, piece (from 0), start (the document's ids before it), length, ids
    (little-endian 32-bit), sequence_id and offset. Each task packs what it reads, so no text
    is shuffled; sequences left with room are packed again across tasks. NULL texts count as
    empty, and rows repeated under one id, or without one, are documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    first = stored(rows.mapInPandas(_cut_and_pack(tokenizer, end_id, capacity), SCHEMA), "packed")
    left = first.where("not filled")
    tasks = max(1, first.rdd.getNumPartitions() // 32)
    again = left.coalesce(tasks).mapInPandas(_pack_again(capacity), SCHEMA)
    return first.where("filled").unionByName(again).drop("filled")
