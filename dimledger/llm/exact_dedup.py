"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to one row per
digest, the digests already indexed are taken out by a sort-merge anti-join that reads the
index without shuffling it, and what is left is appended. Only DataFrame operations run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.llm.shared import ascii_lower, stored


class DigestIndex:
    """Digests seen so far, each with the document that stands for it.

    ``table`` names a table of the session's catalog; it is created when missing. Loads into
    one index must not run at the same time. A load that is repeated after a failure gives the
    same decisions, since a digest already indexed keeps its document.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            spark.sql(
                f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
            )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index ``docs`` (columns doc_id and text) and say which of them stay.

        Texts are equal when identical after lower-casing A to Z; NULL counts as empty. Of
        equal texts new to the index the greatest doc_id stays, and a text indexed earlier
        keeps its earlier document. Returns one row per document: doc_id, keep_id, group_size
        (rows of this load with the text), kept and text_sha256. Rows repeated under one id
        and text are one document; a row without an id stays only if no equal text has one,
        and then once.
        """
        digest = F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256))
        seen = stored(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")).groupBy("doc_id", "digest").agg(F.count("*").alias("n")),
            "digests",
        )
        groups = seen.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.sum("n").alias("group_size"))
        index = self.spark.table(self.table)
        fresh = groups.join(index.hint("merge"), "digest", "left_anti")
        (
            fresh.select("digest", F.col("newest").alias("keep_id"))
            .repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest").sortBy("digest").mode("append").format("parquet").saveAsTable(self.table)
        )
        self.spark.catalog.refreshTable(self.table)
        decided = groups.join(self.spark.table(self.table).hint("merge"), "digest").select("digest", "keep_id", "group_size")
        return seen.join(decided, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under a name of its own."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}")


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns.

    Rows repeated under one id and text are left once. A row without an id stays only if no
    row with an id has its text.
    """
    kept = index.add(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256", "group_size")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("row_id"),
        F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256).alias("row_digest"),
    )
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_digest") == F.col("text_sha256"))
    single = rows.join(kept.where("group_size = 1"), same, "left_semi").select("row.*")
    grouped = rows.join(kept.where("group_size > 1"), same, "left_semi")
    once = grouped.groupBy("row_id", "row_digest").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(once)
