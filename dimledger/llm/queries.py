"""The corpus jobs over a folder of tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm import (
    attention_lm,
    best_fit_packing,
    exact_dedup,
    hard_negatives,
    jaccard_join,
    neighbour_graph,
    packed_tokens,
    piece_lattice,
    quality,
    source_mix,
    substring_dedup,
    token_alignment,
    toxicity,
)
from dimledger.llm.shared import stored, table
from dimledger.session import scratch_location


def word_tokenizer() -> str:
    """The tokenizer file that token counts and ids refer to, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that occur earlier in the corpus, and what was cut."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    packed = best_fit_packing.pack_documents(table(spark, folder, "documents"), word_tokenizer(), end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return exact_dedup.new_index(spark).add(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to packed files and describe what the files hold."""
    path = scratch_location(spark, "tokens")
    packed_tokens.write_tokens(table(spark, folder, "documents"), path, word_tokenizer(), end_id=2)
    read = packed_tokens.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed_tokens.with_starts(stored(read, "token-documents")).select("doc_id", "start", "n_tokens", "ids_crc32")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-duplicates and its number of direct links."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, and the texts decoded from them again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_lattice.encode_texts(table(spark, folder, "documents"), model)
    return encoded.withColumn("decoded", piece_lattice.decoded(F.col("ids"), model))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbour_graph.nearest(table(spark, folder, "embeddings"), every=20, count=20)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by word counts and by the language model."""
    return attention_lm.score_texts(table(spark, folder, "documents"), word_tokenizer())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.aligned_tokens(table(spark, folder, "documents"), *files)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return source_mix.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), max_copies=3)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh first moves to the next label, as
    a stand-in for wrongly labelled rows."""
    rows = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    points = hard_negatives.integer_vectors(rows.withColumn("label", moved))
    return hard_negatives.hard_negatives(points, F.col("node") % 100 == 0)
