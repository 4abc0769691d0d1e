"""The whole pipeline on made-up documents: what must go goes, the rest reaches the sequences."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_what_they_should_and_pack_the_rest(spark, tmp_path):
    draw = random.Random(3)

    def text(count):
        return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8))) for _ in range(count))

    # A made-up slur marks toxic texts.
    shared = text(60)
    rows = [(i, text(80) + (" snarfbag snarfbag" if i % 5 == 0 else "")) for i in range(300)]
    labels = [(i, int(i % 5 == 0), 1) for i in range(300)]
    near = text(300)
    rows += [(1000, near), (1001, near.upper()), (1002, near + " more"), (1003, text(50) + " " + shared), (1004, text(50) + " " + shared), (1005, None), (1006, "")]
    docs = spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], "doc_id long, text string, dropped_id string, n_chars long")
    docs.withColumn("a.b", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in packed}
    toxic = {i for i in range(300) if i % 5 == 0}
    assert len(kept & toxic) <= 3 and len({i for i in range(300)} - toxic - kept) <= 3
    assert len(kept & {1000, 1001, 1002}) == 1 and {1003, 1004} <= kept
    length = {r["doc_id"]: r["length"] for r in packed}
    assert length[1004] < 0.7 * length[1003]
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert len(np.frombuffer(r["ids"], "<u4")) == r["length"]
    assert max(ends.values()) <= 4096
