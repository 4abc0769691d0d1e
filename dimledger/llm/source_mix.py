"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight, up to so many times its own words. A
document is then expected in as many copies as its source's target asks for. The whole copies are
certain; for the rest of each expectation, documents are ranked by random odds divided by the odds
of being included, and the first ones are taken until their words make up the target.

To come near the target although documents differ in length, each source is ranked in classes of
similar length, longest first, and what a class takes too much or too little is settled in the
classes of shorter documents after it. Ranks are counted in narrow bands, so that one small table
per source decides where each class is cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.ids import number_rows
from dimledger.llm.shared import stored
from dimledger.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Bands that ranks are counted in.
BANDS = 1024
CUTS = "cut_source string, cut_length int, last_band int"


def share_out(parts: DataFrame, group: list[str], total: Column) -> DataFrame:
    """Share ``total`` of each group among its rows of ``parts`` by their ``weight``, none getting
    more than its ``most``; what is above is shared again by weight. Adds the column ``share``.

    Each turn finds, per group, what a unit of weight gets once the rows that reached their most
    are left out, until no further row reaches it.
    """
    level = F.coalesce(F.col("level"), F.lit(0.0))
    parts = parts.withColumn("_total", total).withColumn("level", F.lit(0.0))
    reached = -1
    while True:
        full = (F.col("weight") <= 0) | (F.col("most") <= level * F.col("weight"))
        per_group = parts.groupBy(*group).agg(
            ((F.max("_total") - F.sum(F.when(full, F.col("most")).otherwise(0))) / F.nullif(F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.lit(0))).alias("_next"),
        )
        same = F.lit(True)
        for c in group:
            same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}"))
        joined = parts.alias("p").join(per_group.alias("g"), same)
        # A group whose rows are all full keeps its last level.
        parts = cut_lineage(joined.select(*[f"p.`{c}`" for c in parts.columns if c != "level"], F.coalesce("g._next", "p.level").alias("level")))
        now = parts.where(F.col("most") <= level * F.col("weight")).count()
        if now == reached:
            return parts.withColumn("share", F.least(F.col("most").cast("double"), level * F.col("weight"))).drop("level", "_total")
        reached = now


def source_targets(sources: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: the words each is to give.

    Sources take the ``weights`` in turn, in the order of their names' code points, NULL last.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], 0, "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    parts = numbered.withColumn("weight", turn).withColumn("most", F.col("source_size") * max_copies)
    total = sources.agg(F.sum("source_size").alias("total")).scalar()
    return share_out(parts.withColumn("everything", F.lit(0)), ["everything"], total).select("source", "source_size", F.col("share").alias("target"))


def _cuts(seed: int):
    def run(bands: pd.DataFrame) -> pd.DataFrame:
        source, found, open_words = bands["source"].iloc[0], [], 0.0
        bands = bands.sort_values(["length", "band"], ascending=[False, True])
        for length, part in bands.groupby("length", sort=False):
            wanted = part["wanted"].sum() / 1000 + open_words
            taken = np.concatenate([[0], np.cumsum(part["words"].to_numpy())])
            last = int(np.searchsorted(taken, wanted, side="right")) - 1
            if 0 <= last < len(part):
                # The band that the target falls into is taken with the chance that keeps
                # every document's expectation.
                chance = zlib.crc32(f"{seed}/{source}/{length}".encode()) / (1 << 32)
                last += chance < (wanted - taken[last]) / (taken[last + 1] - taken[last])
            last = max(last, 0)
            open_words = wanted - taken[last]
            found.append((source, length, -1 if last == 0 else int(part["band"].iloc[last - 1])))
        return pd.DataFrame(found, columns=["cut_source", "cut_length", "last_band"]).astype({"cut_source": object})

    return run


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, worth: str | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, source, text; other columns are ignored).

    ``worth`` may name a column of positive numbers: in one source, a document worth twice as much
    is expected in twice as many copies, up to ``max_copies``; NULL, zero or less keeps a document
    out. Without it, all documents of a source are worth the same.

    One row per document: doc_id, size (its words; 0 for a NULL text), source_size and target (of
    its source, NULL being one too), copies, and taken, the words of these copies. The same rows
    and seed give the same mix; repeated rows rank alike. Texts without words are never taken.
    """
    text = F.coalesce("text", F.lit(""))
    value = F.lit(1.0) if worth is None else F.greatest(F.coalesce(F.col(worth).cast("double"), F.lit(0.0)), F.lit(0.0))
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), value.alias("worth"),
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 12) + 0.5) / float(1 << 52)).alias("random"),
    )
    sized = stored(sized, "sized-documents")
    by_worth = stored(sized.groupBy("source", "worth").agg(F.sum("size").alias("words")), "source-sizes")
    targets = source_targets(by_worth.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies)
    parts = by_worth.alias("w").join(targets.alias("t"), F.col("w.source").eqNullSafe(F.col("t.source"))).select("w.*", "source_size", "target")
    parts = parts.withColumn("weight", F.col("worth") * F.col("words")).withColumn("most", F.col("words") * max_copies)
    expected = share_out(parts, ["source"], F.col("target"))
    copies = F.least(F.lit(float(max_copies)), F.coalesce(F.col("share") / F.nullif("words", F.lit(0)), F.lit(0.0)))
    expected = stored(expected.select("source", "worth", "source_size", "target", copies.alias("expected")), "expected-copies")

    same = F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.worth") == F.col("e.worth"))
    rows = sized.alias("d").join(expected.alias("e"), same).select("d.*", "source_size", "target", F.floor("expected").alias("certain"), (F.col("expected") % 1).alias("chance"))
    odds = (F.col("random") / (1 - F.col("random"))) / (F.col("chance") / (1 - F.col("chance")))
    rows = rows.withColumn("length", F.floor(F.log2(F.col("size") + 1)).cast("int")).withColumn("band", F.when((F.col("chance") > 0) & (F.col("size") > 0), F.floor(odds / (1 + odds) * BANDS).cast("int")))
    bands = rows.where("band is not null").groupBy("source", "length", "band").agg(
        F.sum("size").alias("words"), F.sum(F.round(F.col("chance") * F.col("size") * 1000).cast("long")).alias("wanted")
    )
    cuts = stored(bands.groupBy("source").applyInPandas(_cuts(seed), CUTS), "mix-cuts")
    at = F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("length") == F.col("cut_length"))
    once_more = F.when(F.col("band") <= F.col("last_band"), 1).otherwise(0)
    taken = rows.join(cuts, at, "left").withColumn("copies", F.when(F.col("size") > 0, F.col("certain") + once_more).otherwise(0).cast("int"))
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
