"""Removing passages that repeat, within and across documents.

A passage of ``min_words`` words that occurs earlier in the corpus, by doc_id and then position,
is cut wherever it begins or ends. Comparing every such window of the corpus would cost too much,
so each window is first known by its anchor, the least hash among the shorter word groups inside
it: equal windows have equal anchors, and neighbouring windows mostly share one. Such neighbours
form a stretch. Stretches whose anchor occurs once are new text. Of the others, those that occur
earlier as they are go whole; only what is left, mostly the edges of passages, is compared window
by window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dimledger.llm.shared import stored
from dimledger.llm.words import MAX_CHARS, MAX_WORDS, MIX, gather

MIN_WORDS = 20
#: Odd bases of the two window hashes.
HIGH, LOW = 0xD6E8FEB86659FD93, 0xA0761D6478BD642D
WORD = re.compile(r"\S+")
CUT_SCHEMA = "text string, removed array<struct<start:int,end:int,text:string>>"
#: Rows that a worker gathers before it hands them on.
ROWS = 200_000


class WordHashes(dict):
    """Word to its hash; forgets its words when they become many."""

    chars = 0

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS or self.chars > MAX_CHARS:
            self.clear()
            self.chars = 0
        value = self[word] = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        self.chars += len(word)
        return value

    def of(self, text: str) -> np.ndarray:
        """Hashes of the text's words; case and white space do not count."""
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def span_hashes(words: np.ndarray, at: np.ndarray, sizes: np.ndarray | int, base: int = HIGH) -> np.ndarray:
    """A hash of the ``sizes`` words from each of ``at`` on, equal wherever the words are."""
    count = 1 << max(12, len(words).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, count)[: len(words)], dtype=np.uint64)])
    found = (total[at + sizes] - total[at]) * _powers(pow(base, -1, 1 << 64), count)[at]
    found = (found ^ (found >> np.uint64(32))) * MIX
    return (found ^ (found >> np.uint64(29))).view(np.int64)


def window_anchors(words: np.ndarray, min_words: int) -> np.ndarray:
    """For every window of ``min_words`` words, the least hash of the groups of half as many in it."""
    if len(words) < min_words:
        return np.zeros(0, np.int64)
    group = (min_words + 1) // 2
    least, size, groups = span_hashes(words, np.arange(len(words) - group + 1), group), 1, min_words - group + 1
    while size < groups:
        step = min(size, groups - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    return least


def stretches(anchors: np.ndarray, min_words: int) -> np.ndarray:
    """Where each stretch of windows with one anchor starts. None has over ``min_words`` windows,
    so that a window and its repeat behind it never share one."""
    place = np.arange(len(anchors))
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])[: len(anchors)]
    return np.flatnonzero((place - np.maximum.accumulate(np.where(new, place, 0))) % min_words == 0)


def _in_parts(found: Iterator[tuple[int, dict[str, np.ndarray]]]) -> Iterator[pd.DataFrame]:
    """Columns found for one document after the other, as frames of about ``ROWS`` rows."""

    def frame():
        columns = {name: np.concatenate([part[name] for _, part in waiting]) for name in waiting[0][1]}
        sizes = [len(next(iter(part.values()))) for _, part in waiting]
        return pd.DataFrame({"doc_id": np.repeat(np.array([d for d, _ in waiting], np.int64), sizes), **columns})

    waiting, rows = [], 0
    for doc_id, part in found:
        size = len(next(iter(part.values())))
        if size:
            waiting.append((doc_id, part))
            rows += size
        if rows >= ROWS:
            yield frame()
            waiting, rows = [], 0
    if waiting:
        yield frame()


def _stretch_rows(min_words: int, whole: bool):
    """The anchor of every stretch; with ``whole`` also its place, its words and their hash."""

    def found(batches):
        known = WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = known.of(text)
                anchors = window_anchors(words, min_words)
                at = stretches(anchors, min_words)
                if len(at) and whole:
                    sizes = np.diff(np.append(at, len(anchors))) + min_words - 1
                    yield doc_id, {"at": at.astype(np.int32), "words": sizes.astype(np.int32), "anchor": anchors[at], "hash": span_hashes(words, at, sizes)}
                elif len(at):
                    yield doc_id, {"anchor": anchors[at]}

    return lambda batches: _in_parts(found(batches))


def _window_rows(min_words: int):
    def found(batches):
        known = WordHashes()
        for batch in batches:
            for doc_id, text, starts, sizes in zip(batch["doc_id"], batch["text"], batch["at"], batch["words"]):
                words = known.of(text)
                at = np.unique(gather(starts.astype(np.int64), sizes.astype(np.int64) - min_words + 1))
                at = at[at + min_words <= len(words)]
                yield doc_id, {"at": at.astype(np.int32), "hash": span_hashes(words, at, min_words), "anchor": span_hashes(words, at, min_words, LOW)}

    return lambda batches: _in_parts(found(batches))


def cut_text(text: str, at: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, known: WordHashes) -> tuple[str, list[tuple[int, int, str]]]:
    """The text without its repeated passages, and those passages with their offsets.

    ``at``, ``sizes`` and ``hashes`` have the first word, number of words and hash of repeated
    stretches; one whose hash differs belongs to another text under the same id and is left alone.
    """
    words = known.of(text)
    inside = at + sizes <= len(words)
    at, sizes, hashes = at[inside].astype(np.int64), sizes[inside].astype(np.int64), hashes[inside]
    same = span_hashes(words, at, sizes) == hashes
    # Stretches that touch or overlap are one passage.
    depth = np.bincount(at[same], minlength=len(words) + 1) - np.bincount(at[same] + sizes[same], minlength=len(words) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    if not len(edges):
        return text, []
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    starts[0] = 0
    spans = [(starts[a], starts[b]) for a, b in edges.reshape(-1, 2)]
    kept = [text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)])]
    return "".join(kept), [(start, end, text[start:end]) for start, end in spans]


def _with_first(rows: DataFrame, min_words: int) -> DataFrame:
    """``rows`` with ``repeats``: whether the same words occur earlier, without overlap."""
    keys = ["anchor", "hash"]
    first = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    apart = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + min_words)
    return rows.join(first, keys, "left").withColumn("repeats", F.coalesce(apart, F.lit(False))).drop("first")


def _of_repeated_anchors(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    return rows.join(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "anchor")


def _by_document(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per document with the ``columns`` as arrays."""
    listed = rows.groupBy(F.col("doc_id").alias("row_id")).agg(F.collect_list(F.struct(*columns)).alias("all"))
    return listed.select("row_id", *[F.col(f"all.{c}").alias(c) for c in columns])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (columns doc_id and text, any others) with repeated passages cut out.

    A passage is a run of at least ``min_words`` words, every ``min_words`` of which occur one
    after the other earlier in the corpus, without overlap; it may begin and end anywhere. Adds
    ``removed``: an array of (start, end, text) with character offsets into the original text; it
    replaces a column of that name. Case and white space do not count. Every document stays, if
    with an empty text. Rows without an id or a text are returned as they are; rows repeated
    under one id are one document and cut alike.
    """
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = rows.mapInPandas(_stretch_rows(min_words, whole=False), "doc_id long, anchor long")
    every = rows.mapInPandas(_stretch_rows(min_words, whole=True), "doc_id long, at int, words int, anchor long, hash long")
    shared = stored(_of_repeated_anchors(every, anchors), "stretches")
    compared = stored(_with_first(shared, min_words), "compared")
    left = compared.where("not repeats")
    edges = _by_document(_of_repeated_anchors(left, left), "at", "words")
    windows = rows.join(edges, F.col("doc_id") == F.col("row_id")).mapInPandas(_window_rows(min_words), "doc_id long, at int, hash long, anchor long")
    windows = _with_first(stored(windows, "windows"), min_words).withColumn("words", F.lit(min_words))
    marks = ["doc_id", "at", "words", "hash"]
    repeated = compared.where("repeats").select(*marks).unionByName(windows.where("repeats").select(*marks))
    by_doc = _by_document(repeated, "at", "words", "hash")
    columns = [c for c in docs.columns if c != "removed"]
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("doc_id").cast("long").alias("row_id"), "text").join(by_doc, "row_id", "left")

    @F.pandas_udf(CUT_SCHEMA)
    def cut(text: pd.Series, at: pd.Series, words: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        known = WordHashes()
        found = [(t, []) if a is None or t is None else cut_text(t, a, w, h, known) for t, a, w, h in zip(text, at, words, hashes)]
        return pd.DataFrame(found, columns=["text", "removed"])

    done = joined.select("row", cut("text", "at", "words", "hash").alias("cut"))
    return done.select(*[F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in columns], F.col("cut.removed").alias("removed"))
