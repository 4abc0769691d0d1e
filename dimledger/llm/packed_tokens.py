"""Token ids in compact binary files.

Every id takes only the bits that the vocabulary needs. A file is a row of blocks and a footer,
each followed by one line feed, in ascending doc_id order across the files of a folder:

* block: a header (counts of documents, of documents without an id, and of token ids), the
  documents' ids and token counts, then the packed token ids. A block ends with a document.
* footer: for each block its byte offset, its first token's place in the file and its greatest
  doc_id, then the number of blocks and the bit width.

The footer lets a reader seek to the block of one document, and fixed widths let it unpack any
range of ids with numpy. Spark's text writer stores the files, so any file system that Spark
writes to will do, and a lost task leaves no partial file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimledger.llm.words import encoder

HEADER = np.dtype([("documents", "<u4"), ("without_id", "<u4"), ("tokens", "<u8")])
ENTRY = np.dtype([("offset", "<u8"), ("first_token", "<u8"), ("last_id", "<i8")])
TAIL = np.dtype([("blocks", "<u4"), ("bits", "<u4")])
BLOCK_TOKENS = 65_536


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, one after the other, lowest bit first."""
    # Eight ids fill ``bits`` whole bytes, so every eighth id lies alike in its bytes.
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids.astype(np.uint64) & np.uint64((1 << bits) - 1)
    packed = np.zeros((len(groups), bits), np.uint8)
    for n in range(8):
        for byte in range(n * bits // 8, (n * bits + bits + 7) // 8):
            ahead = n * bits - 8 * byte
            packed[:, byte] |= (groups[:, n] << np.uint64(ahead) if ahead > 0 else groups[:, n] >> np.uint64(-ahead)).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes | memoryview, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on, without touching more than seven before."""
    begin, end = first // 8, -(-(first + count) // 8)
    held = np.frombuffer(data, np.uint8)[begin * bits : end * bits]
    packed = np.zeros((end - begin, bits), np.uint8)
    packed.ravel()[: len(held)] = held
    groups = np.zeros((end - begin, 8), np.uint32)
    for n in range(8):
        for byte in range(n * bits // 8, (n * bits + bits + 7) // 8):
            part, ahead = packed[:, byte].astype(np.uint32), n * bits - 8 * byte
            groups[:, n] |= part >> np.uint32(ahead) if ahead > 0 else part << np.uint32(-ahead)
    return groups.ravel()[first - 8 * begin :][:count] & np.uint32((1 << bits) - 1)


def bit_width(vocabulary: int) -> int:
    return max(1, int(vocabulary - 1).bit_length())


def _blocks(tokenizer: str, end_id: int):
    """Rows sorted by doc_id in, one payload for each block and for the footer out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer)
        bits = bit_width(max(words.vocabulary, end_id + 1))
        entries, offset, place = [], 0, 0
        ids, tokens = [], []

        def block() -> bytes:
            known = np.array([i for i in ids if i is not None], "<i8")
            header = np.array([(len(ids), len(ids) - len(known), sum(map(len, tokens)))], HEADER)
            lengths = np.array([len(t) for t in tokens], "<u4")
            return header.tobytes() + known.tobytes() + lengths.tobytes() + pack(np.concatenate(tokens), bits)

        def close() -> pd.DataFrame:
            nonlocal offset, place
            payload = block()
            entries.append((offset, place, ids[-1] if ids[-1] is not None else np.iinfo(np.int64).min))
            offset += len(payload) + 1
            place += sum(map(len, tokens))
            ids.clear(), tokens.clear()
            return pd.DataFrame({"payload": [payload]})

        size = 0
        for batch in batches:
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, found in zip(doc_ids, words.encode(batch["text"].fillna(""))):
                ids.append(doc_id)
                tokens.append(np.append(found, np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield close()
                    size = 0
        if ids:
            yield close()
        if entries:
            yield pd.DataFrame({"payload": [np.array(entries, ENTRY).tobytes() + np.array([(len(entries), bits)], TAIL).tobytes()]})

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole text of every row of ``docs`` (columns doc_id and text) and write it.

    ``end_id`` follows each document. NULL texts count as empty; rows without an id come
    first; rows repeated under one id are written one by one.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    payloads = ordered.mapInPandas(_blocks(tokenizer, end_id), "payload binary")
    payloads.select(F.col("payload").cast("string")).write.option("maxRecordsPerFile", 0).option("compression", "none").text(folder)


@dataclass
class TokenFile:
    """Random access to one file's bytes."""

    data: bytes

    def __post_init__(self):
        end = len(self.data) - 1
        self.blocks, self.bits = (int(x) for x in np.frombuffer(self.data[end - TAIL.itemsize : end], TAIL)[0])
        end -= TAIL.itemsize
        self.entries = np.frombuffer(self.data[end - self.blocks * ENTRY.itemsize : end], ENTRY)

    def block(self, n: int) -> tuple[np.ndarray, np.ndarray, int, int]:
        """Of block ``n``: doc_ids (masked where missing), token counts, the first token's
        place in the file, and the offset of the packed ids."""
        at = int(self.entries["offset"][n])
        docs, missing, _ = (int(x) for x in np.frombuffer(self.data, HEADER, 1, at)[0])
        at += HEADER.itemsize
        ids = np.ma.masked_all(docs, np.int64)
        ids[missing:] = np.frombuffer(self.data, "<i8", docs - missing, at)
        at += 8 * (docs - missing)
        return ids, np.frombuffer(self.data, "<u4", docs, at).astype(np.int64), int(self.entries["first_token"][n]), at + 4 * docs

    def tokens(self, block_at: int, first: int, count: int) -> np.ndarray:
        return unpack(memoryview(self.data)[block_at:], self.bits, first, count)

    def document(self, doc_id: int) -> np.ndarray | None:
        """The token ids of one document, reading only its block."""
        n = int(np.searchsorted(self.entries["last_id"], doc_id))
        if n == self.blocks:
            return None
        ids, lengths, _, at = self.block(n)
        hit = np.flatnonzero(np.ma.filled(ids == doc_id, False))
        return self.tokens(at, int(lengths[: hit[0]].sum()), int(lengths[hit[0]])) if len(hit) else None


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            if not content:
                continue
            file = TokenFile(content)
            number = int(path.rpartition("/part-")[2].split("-")[0])
            for n in range(file.blocks):
                ids, lengths, place, at = file.block(n)
                tokens = file.tokens(at, 0, int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if m else int(i) for i, m in zip(ids.data, np.ma.getmaskarray(ids))], "Int64"),
                        "file": number,
                        "place": place + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [tokens[e - k : e].tobytes() for e, k in zip(ends, lengths)],
                    }
                )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder that ``write_tokens`` made: doc_id, file number, place of its
    first token in the file, n_tokens, and ids as little-endian 32-bit integers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInPandas(_documents, "doc_id long, file int, place long, n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``: the number of token ids before the document over all files."""
    # One row per file is all that the window over the files sees.
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    base = files.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    return documents.join(base, "file").withColumn("start", F.col("base") + F.col("place")).drop("base")
