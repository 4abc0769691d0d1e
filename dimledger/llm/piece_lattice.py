"""SentencePiece encoding and decoding as joins with the piece table.

Each distinct word of the corpus is encoded once. All its substrings up to the longest piece
are joined with the piece table; the matches are the edges of a lattice over the word. They are
grouped by word and folded into one segmentation by a higher-order aggregate: for a unigram
model by Viterbi, for a byte-pair model by its merges, highest score first, since its scores
rank merges and do not add up. The ids are then put back in the order of each text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm.shared import stored
from dimledger.llm.word_blocks import flat, word_blocks
from dimledger.llm.words import gather

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Longer words go through the library, as a fold over them would take quadratic time.
LONGEST_WORD = 48
UNKNOWN_PENALTY = 10.0


@lru_cache(maxsize=2)
def processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_table(spark: SparkSession, path: str) -> DataFrame:
    """id, piece and score of the pieces that text can match."""
    sp = processor(path)
    rows = [(i, sp.id_to_piece(i), float(sp.get_score(i))) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    return spark.createDataFrame(rows, "id int, piece string, score double")


def split_units(text: str) -> list[bytes]:
    """Words with the spaces before them marked; no piece joins a word and a space behind it."""
    marked = SPACE + text.replace(" ", SPACE) if text else ""
    return [u.encode("utf-8", "surrogatepass") for u in UNIT.findall(marked)]


def lattice(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """``words`` (word string) with edges: array of (score, start, end, id), places from 1."""
    size = F.length("word")
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(1), size),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(longest), size - i + 1)),
                lambda n: F.struct(i.alias("start"), (i + n).alias("end"), F.substring(F.col("word"), i, n).alias("piece")),
            ),
        )
    )
    found = words.select("word", F.inline(spans)).join(F.broadcast(pieces), "piece")  # a vocabulary is bounded
    return found.groupBy("word").agg(F.collect_list(F.struct("score", "start", "end", "id")).alias("edges"))


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def merged(word: Column, longer: Column) -> Column:
    """Borders of a word's pieces when neighbours merge by highest score, leftmost first.
    ``longer`` holds the edges of two characters or more."""
    size = F.length(word)

    def merge(borders: Column, _: Column) -> Column:
        def joins(e: Column) -> Column:
            return F.array_contains(borders, e["start"]) & (F.array_position(borders, e["end"]) == F.array_position(borders, e["start"]) + 2)

        best = F.array_max(F.transform(F.filter(longer, joins), lambda e: F.struct(e["score"].alias("score"), (-e["start"]).alias("left"), e["end"].alias("end"))))
        return let(best, lambda b: F.when(b.isNull(), borders).otherwise(F.filter(borders, lambda x: (x <= -b["left"]) | (x >= b["end"]))))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), F.sequence(F.lit(1), size + 1), merge)


def best_path(word: Column, edges: Column) -> Column:
    """Borders of the segmentation of greatest total score, by Viterbi. A character without a
    piece costs ``UNKNOWN_PENALTY`` more than the worst edge of the word."""
    size = F.length(word)
    worst = F.array_min(F.transform(edges, lambda e: e["score"])) - UNKNOWN_PENALTY

    def extend(best: Column, place: Column) -> Column:
        ending = F.filter(edges, lambda e: e["end"] == place)
        steps = F.transform(ending, lambda e: F.struct((F.element_at(best, e["start"])["score"] + e["score"]).alias("score"), e["start"].alias("back")))
        alone = F.struct((F.element_at(best, place - 1)["score"] + worst).alias("score"), (place - 1).alias("back"))
        known = F.exists(ending, lambda e: e["start"] == place - 1)
        return F.concat(best, F.array(F.array_max(F.when(known, steps).otherwise(F.concat(steps, F.array(alone))))))

    first = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("back")))
    best = F.aggregate(F.sequence(F.lit(2), size + 1), first, extend)

    def follow(borders: Column, _: Column) -> Column:
        back = F.element_at(best, F.element_at(borders, 1))["back"]
        return F.when(back > 0, F.concat(F.array(back), borders)).otherwise(borders)

    return F.aggregate(F.sequence(F.lit(1), size), F.array(size + 1), follow)


def encode_words(words: DataFrame, path: str, kind: str) -> DataFrame:
    """``words`` (word string, distinct) with their piece ids; word comes back as binary."""
    sp = processor(path)
    unknown, byte_ids = sp.unk_id(), [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    with_bytes = byte_ids[0] != unknown
    pieces = piece_table(words.sparkSession, path)
    longest = max(len(sp.id_to_piece(i)) for i in range(sp.get_piece_size()))
    edges = lattice(words.where(F.length("word") <= LONGEST_WORD), pieces, longest)
    if kind == "bpe":
        edges = edges.withColumn("longer", F.filter("edges", lambda e: e["end"] - e["start"] > 1))
        borders = merged(F.col("word"), F.col("longer"))
    else:
        borders = best_path(F.col("word"), F.col("edges"))
    cut = edges.select("word", "edges", borders.alias("borders"))

    def ids_between(start: Column, end: Column) -> Column:
        hit = F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == end))
        code = F.hex(F.substring(F.col("word"), start, F.lit(1)))
        in_bytes = F.transform(
            F.sequence(F.lit(1), F.length(code), F.lit(2)),
            lambda k: F.element_at(F.lit(byte_ids), F.conv(F.substring(code, k, F.lit(2)), 16, 10).cast("int") + 1),
        )
        return F.when(F.size(hit) > 0, F.transform(hit, lambda e: e["id"])).otherwise(in_bytes if with_bytes else F.array(F.lit(unknown)))

    pairs = F.zip_with(F.slice("borders", 1, F.size("borders") - 1), F.slice("borders", 2, F.size("borders") - 1), ids_between)
    # In two steps: within a lambda, "word" would mean the new column of that name.
    short = cut.select("word", F.flatten(pairs).alias("ids")).select(F.col("word").cast("binary").alias("word"), "ids")

    def with_library(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [w.decode("utf-8", "surrogatepass")[1:].replace(SPACE, " ") for w in batch["word"]]
            yield batch.assign(ids=[processor(path).encode(t) for t in texts])

    long = words.where(F.length("word") > LONGEST_WORD).select(F.col("word").cast("binary")).mapInPandas(with_library, "word binary, ids array<int>")
    return short.unionByName(long)


def encode_texts(docs: DataFrame, path: str, kind: str = "bpe") -> DataFrame:
    """Piece ids of every whole text of ``docs`` (columns doc_id and text): doc_id and ids.

    ``path`` names a model file whose normaliser leaves text as it is, and ``kind`` its type,
    bpe or unigram. NULL and empty texts have no ids; rows repeated under one id, or without
    one, are encoded one by one.
    """
    texts, words = word_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(False).alias("learn")), split_units)
    # A fold costs far more than its row's bytes suggest, so Spark must not merge partitions.
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Strings from here on: the edges are then grouped where their words already are.
    distinct = words.select(F.col("word").cast("string").alias("word")).repartition(tasks, "word").distinct()
    encoded = stored(encode_words(distinct, path, kind), "pieces")

    def put_back(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("number")
        lengths = np.fromiter(map(len, words["ids"]), np.int64, len(words))
        ids, starts = np.concatenate([*words["ids"], np.zeros(0, np.int32)]).astype(np.int32), np.cumsum(lengths) - lengths
        numbers, sizes = flat(texts["words"], "<u4")
        found = [ids[gather(starts[w], lengths[w])] for w in np.split(numbers, np.cumsum(sizes)[:-1])]
        return pd.DataFrame({"doc_id": texts["doc_id"].to_numpy(), "ids": found})

    by_block = words.join(encoded, "word").select("block", "number", "ids").groupBy("block")
    return texts.groupBy("block").cogroup(by_block).applyInPandas(put_back, "doc_id long, ids array<int>")


def decoded(ids: Column, path: str) -> Column:
    """The text that piece ids stand for; bytes are put together to characters."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        sp = processor(path)
        pieces = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            pieces.append(bytes([int(piece[1:-1], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else piece.replace(SPACE, " ").encode())
        return ids.map(lambda x: b"".join(map(pieces.__getitem__, x)).decode("utf-8", "replace")[1:])

    return decode(ids)
