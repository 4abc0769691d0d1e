"""Where two tokenizers cut the same texts, and which of their tokens usually go together.

Both tokenizers split a text's bytes (with a space before it) without gaps. Tokens of both are
sorted by where they start; a group ends where the next token starts at or after everything seen
so far. Inside a group, each pair of tokens that share a byte is a link. How many documents of the
whole corpus link two ids tells how well each link is attested.

Words repeat and no token reaches across them, so each distinct word of a block of texts is cut
and aligned once. Texts are rows of word numbers from then on, and a block's distinct id pairs meet
the corpus-wide counts in a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.shared import stored
from dimledger.llm.words import WordTable, gather, slices

#: A block of texts ends after this many characters or distinct words.
BLOCK_CHARS, BLOCK_WORDS = 24_000_000, 600_000
#: An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 24

#: Where a text may be cut at a space: no white space before it or after it. Most texts have no
#: other spaces and are simply split.
OTHER_SPACE = re.compile(r"^ |^$| \s| $")
CUT = re.compile(r"(?<=[^ ]) (?=\S)")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
TEXTS = "block long, doc_id string, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string, words binary, links binary, sizes binary"
PAIRS = "number int, pair long, documents long"
RESULT = "doc_id string, " + ", ".join(f"{c} long" for c in COUNTS) + ", n_best long, count_sum long, groups_sha256 string"


def text_words(text: str) -> list[str]:
    """Pieces of ``text`` between spaces that neither tokenizer joins over."""
    return CUT.split(text) if OTHER_SPACE.search(text) else text.split(" ")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes of every token of theirs."""

    def __init__(self, byte_level_file: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level_file)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        to_byte = byte_of_character()
        entries = {i: t for t, i in self.first.get_vocab(with_added_tokens=False).items()}
        self.first_bytes = [bytes(to_byte[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def cut(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids of all words and their number per word, by both; none where the tokens' bytes
        differ from the word's."""
        found = []
        for at in range(0, len(words), 1000):
            # Arrays at once: millions of small lists would keep Python's collector busy.
            found.append(self._cut(words[at : at + 1000]))
        a_ids, a_sizes, b_ids, b_sizes = map(np.concatenate, zip(*found))
        return (a_ids, a_sizes), (b_ids, b_sizes)

    def _cut(self, words: list[str]) -> tuple[np.ndarray, ...]:
        spaced = [" " + w for w in words]
        a = _flat([e.ids for e in self.first.encode_batch_fast(spaced, add_special_tokens=False)])
        b = _flat(self.second.encode(words, num_threads=1))
        if _same_bytes(spaced, *a, self.first_bytes) and _same_bytes(spaced, *b, self.second_bytes):
            return (*a, *b)
        if len(words) == 1:
            return (a[0][:0], a[1] * 0, b[0][:0], b[1] * 0)
        half = len(words) // 2
        return tuple(map(np.concatenate, zip(self._cut(words[:half]), self._cut(words[half:]))))


def _same_bytes(words: list[str], ids: np.ndarray, sizes: np.ndarray, token_bytes: list[bytes]) -> bool:
    """Whether the tokens of every word hold exactly its bytes."""
    tokens = list(map(token_bytes.__getitem__, ids.tolist()))
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))])[np.cumsum(sizes)]
    whole = list(map(str.encode, words))
    return b"".join(tokens) == b"".join(whole) and np.array_equal(ends, np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole))))


@lru_cache(maxsize=1)
def tokenizers(byte_level_file: str, piece_model: str) -> Tokenizers:
    """One pair of tokenizers per worker process and files."""
    return Tokenizers(byte_level_file, piece_model)


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting whole numbers is faster than hashing them."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two cuts of the same bytes, given where their tokens end (rising).

    Returns the group of each token of either, numbered from 0, and the links as two lists of
    token positions.
    """
    a_starts, b_starts = (np.concatenate([[0], e[:-1]]).astype(np.int64)[: len(e)] for e in (a_ends, b_ends))
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((np.arange(len(starts)), starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]])[: len(order)])
    # Tokens of one side follow each other, so those that overlap a token are neighbours.
    first = np.searchsorted(b_ends, a_starts, side="right")
    overlapping = np.searchsorted(b_starts, a_ends, side="left") - first
    return group[: len(a_ends)], group[len(a_ends) :], np.repeat(np.arange(len(a_ends)), overlapping), gather(first, overlapping)


def _written_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, sizes: np.ndarray, digits: np.ndarray) -> list[str]:
    """Each word's groups as text, ``a1,a2|b1;a3|b2,b3``, given its number of tokens and the
    digits of every id."""
    ids, group, side = np.concatenate([a, b]), np.concatenate([a_group, b_group]), np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((np.arange(len(ids)), side, group))
    ids, group, side = ids[order], group[order], side[order]
    parts = np.empty(2 * len(ids), object)
    parts[::2] = digits[ids]
    same_group = np.concatenate([group[1:] == group[:-1], [False]])[: len(ids)]
    same_side = np.concatenate([side[1:] == side[:-1], [False]])[: len(ids)]
    parts[1::2] = np.array([";", "|", ","], object)[same_group.astype(int) + (same_group & same_side)]
    ends = np.cumsum(sizes) * 2
    # The separator after a word's last token is left to whoever joins the words.
    return ["".join(parts[e - 2 * n : e - 1]) if n else "" for n, e in zip(sizes.tolist(), ends.tolist())]


class _Block:
    """Distinct words of consecutive texts, aligned once, and the id pairs of their links."""

    def __init__(self, both: Tokenizers):
        self.both, self.table, self.chars = both, WordTable(), 0
        self.counts = np.zeros((0, 4), np.int64)
        self.written: list[str] = []
        self.pairs, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.a_length = np.fromiter(map(len, both.first_bytes), np.int64, len(both.first_bytes))
        self.b_length = np.fromiter(map(len, both.second_bytes), np.int64, len(both.second_bytes))
        self.digits = np.array(list(map(str, range(max(len(self.a_length), len(self.b_length))))), object)

    def learn(self) -> None:
        words = self.table.take_fresh()
        if not words:
            return
        (a, a_sizes), (b, b_sizes) = self.both.cut(words)
        a_group, b_group, left, right = align(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        word_of_a = np.repeat(np.arange(len(words)), a_sizes)
        links = np.bincount(word_of_a[left], minlength=len(words))
        # A word's first token always opens a group.
        opened = np.diff(a_group, prepend=-1) > 0
        groups = np.bincount(word_of_a[opened], minlength=len(words))
        self.counts = np.concatenate([self.counts, np.stack([a_sizes, b_sizes, groups, links], 1)])
        self.written += _written_groups(a, b, a_group, b_group, a_sizes + b_sizes, self.digits)
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(links) - links])
        self.pairs = np.concatenate([self.pairs, a[left] * PAIR + b[right]])

    def add(self, texts: list[str]) -> Iterator[tuple]:
        """Counts, digest of the groups and word numbers of each text."""
        import hashlib

        found = [self.table.rows(text_words(t)) if t else np.zeros(0, np.int64) for t in texts]
        self.learn()
        self.chars += sum(map(len, texts))
        valid = self.counts[:, 0] > 0
        found = [rows if len(rows) and valid[rows].all() else rows[:0] for rows in found]
        self._count_pairs(found)
        for rows in found:
            counts = self.counts[rows].sum(axis=0)
            text = ";".join(map(self.written.__getitem__, rows.tolist()))
            yield (*counts.tolist(), hashlib.sha256(text.encode()).hexdigest() if text else "", rows.astype("<u4").tobytes())

    def _count_pairs(self, found: list[np.ndarray]) -> None:
        """Note in how many of these texts each id pair is linked."""
        count = max(1, len(self.table))
        words = _distinct(np.repeat(np.arange(len(found)), [len(r) for r in found]) * count + np.concatenate(found))
        text, word = np.divmod(words, count)
        links = self.counts[word, 3]
        linked, number = np.unique(self.pairs[gather(self.starts[word], links)], return_inverse=True)
        once = _distinct(np.repeat(text, links) * max(1, len(linked)) + number)
        self.seen.append((linked, np.bincount(once % max(1, len(linked)), minlength=len(linked))))

    def full(self) -> bool:
        return self.chars >= BLOCK_CHARS or len(self.table) >= BLOCK_WORDS

    def listed(self, block: int) -> tuple[pd.DataFrame, tuple]:
        """The block's distinct pairs with their numbers of texts, and each word's links."""
        pairs, number = np.unique(self.pairs, return_inverse=True)
        documents = np.zeros(len(pairs), np.int64)
        for linked, texts in self.seen:
            documents[np.searchsorted(pairs, linked)] += texts
        rows = pd.DataFrame({"block": block, "number": np.arange(len(pairs), dtype=np.int32), "pair": pairs, "documents": documents})
        return rows, (number.astype("<u4").tobytes(), self.counts[:, 3].astype("<u4").tobytes())


def _blocks(byte_level_file: str, piece_model: str):
    text_columns = [c.split()[0] for c in TEXTS.split(", ")]
    columns = [*text_columns, *(c.split()[0] for c in PAIRS.split(", "))]

    def rows_of(part: pd.DataFrame) -> pd.DataFrame:
        return part.reindex(columns=columns).astype({"doc_id": object, "groups_sha256": object})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        block = _Block(tokenizers(byte_level_file, piece_model))

        def close() -> Iterator[pd.DataFrame]:
            rows, (links, sizes) = block.listed(number)
            yield rows_of(pd.DataFrame([(number, links, sizes)], columns=["block", "links", "sizes"]))
            for at in range(0, len(rows), 100_000):
                yield rows_of(rows.iloc[at : at + 100_000])

        for batch in batches:
            ids, at = batch["doc_id"].tolist(), 0
            for part in slices(batch["text"].fillna("")):
                found = [(number, i, *rest) for i, rest in zip(ids[at : at + len(part)], block.add(part))]
                at += len(part)
                yield rows_of(pd.DataFrame(found, columns=text_columns[:-2]))
                if block.full():
                    yield from close()
                    number, block = number + 1, _Block(block.both)
        yield from close()

    return run


def _attested(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Sum the corpus-wide counts of each text's links, from one block's words and pairs."""
    is_text = texts["words"].notna()
    listed = texts[~is_text].iloc[0]
    links, sizes = np.frombuffer(listed["links"], "<u4"), np.frombuffer(listed["sizes"], "<u4").astype(np.int64)
    stats = np.zeros((len(pairs), 2), np.int64)
    stats[pairs["number"].to_numpy()] = pairs[["best", "documents"]].to_numpy()
    total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(stats[links], axis=0)])
    ends = np.cumsum(sizes)
    by_word = total[ends] - total[ends - sizes]
    out = texts[is_text]
    sums = [by_word[np.frombuffer(w, "<u4")].sum(axis=0) for w in out["words"]]
    out = out.assign(n_best=[int(s[0]) for s in sums], count_sum=[int(s[1]) for s in sums])
    return out[[c.split()[0] for c in RESULT.split(", ")]].astype({"doc_id": object, "groups_sha256": object})


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_model: str) -> DataFrame:
    """Align the tokens of ``docs`` (doc_id, text; other columns are ignored) by two tokenizers.

    One row per document, repeated and NULL ids included: numbers of tokens (n_a, n_b), groups
    and links; n_best, the links whose id pair is linked in as many documents as any pair with the
    same first id (ties count); count_sum, these document counts summed over the links; and
    groups_sha256, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``. A text that is NULL,
    empty, or changed by one of the tokenizers has zeros and an empty digest, and counts nowhere.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    both = stored(rows.mapInPandas(_blocks(byte_level_file, piece_model), f"{TEXTS}, {PAIRS}"), "aligned-blocks")
    texts = both.where(F.col("pair").isNull()).select(*(c.split()[0] for c in TEXTS.split(", ")))
    pairs = both.where(F.col("pair").isNotNull()).select(F.col("block").alias("listed_in"), "number", "pair", "documents")
    totals = stored(pairs.groupBy("pair").agg(F.sum("documents").alias("documents")), "linked-pairs")
    first_id = F.floor(F.col("pair") / PAIR).alias("first_id")
    most = totals.groupBy(first_id).agg(F.max("documents").alias("most"))
    graded = totals.withColumn("first_id", first_id).join(most, "first_id").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))
    known = pairs.drop("documents").join(graded, "pair").select("listed_in", "number", "best", "documents")
    found = texts.groupBy("block").cogroup(known.groupBy("listed_in")).applyInPandas(_attested, RESULT)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
