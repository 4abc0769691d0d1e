"""Landing batches are appended whole or not at all, once, with new ids."""

import datetime as dt

from pyspark.sql import functions as F

from dimledger.plans import ingest
from dimledger.session import scratch_location
from dimledger.sources.tables import ensure_tables
from dimledger.spec import LOG_SCHEMA, PERSON_RECORD_SCHEMA

T0 = dt.datetime(2026, 9, 1, 12, 0)


def landing(spark):
    # Made-up landing records: batch 61 has a redelivered copy and a braced upper-case key;
    # batch 62 misses an e-mail and must be rejected whole.
    rows = [
        (61, " {0B7E9C2A-1D3F-4A5B-8C6D-7E8F9A0B1C2D} ", "Ada", "Lee", T0, "ada@example.com", T0, T0, T0),
        (61, "1c1c1c1c-2d2d-4e4e-8f8f-909090909090", " Bo", "Ray", None, "", T0, T0, T0),
        (61, "1c1c1c1c-2d2d-4e4e-8f8f-909090909090", " Bo", "Ray", None, "", T0, T0, T0),
        (62, None, "Cy", "Fox", T0, None, T0, T0, T0),
        (62, "2a2a2a2a-3b3b-4c4c-8d8d-5e5e5e5e5e5e", "Di", "Poe", T0, "di@example.com", T0, T0, T0),
    ]
    return spark.createDataFrame(rows, PERSON_RECORD_SCHEMA)


def test_append_accepts_whole_batches_once(spark):
    log = scratch_location(spark, "test-log")
    quarantine = scratch_location(spark, "test-quarantine")
    seed = spark.createDataFrame([(5, "k", "A", "B", None, "e", T0, T0, T0, 1)], LOG_SCHEMA)
    ingest.landed_log(spark, log).append(seed)

    added = ingest.append_landing(spark, landing(spark), log, quarantine).collect()
    assert sorted(r["id"] for r in added) == [6, 7]
    keys = {r["user_id"] for r in added}
    assert keys == {"0b7e9c2a-1d3f-4a5b-8c6d-7e8f9a0b1c2d", "1c1c1c1c-2d2d-4e4e-8f8f-909090909090"}
    assert {r["first_name"] for r in added} == {"Ada", " Bo"}
    assert {r["load_batch"] for r in added} == {61}

    again = ingest.append_landing(spark, landing(spark), log, quarantine)
    assert again.count() == 0
    assert ingest.read_log(spark, log).count() == 3
    rejected = ingest.quarantine(spark, quarantine).read().orderBy("first_name").collect()
    assert [(r["batch_no"], r["first_name"], r["missing"], r["reason"]) for r in rejected] == [(62, "Cy", "email", "email missing in 1 rows"), (62, "Di", "", "email missing in 1 rows")]


def test_every_part_of_a_split_batch_arrives_once(spark):
    log, aside = scratch_location(spark, "test-log-parts"), scratch_location(spark, "test-parts-aside")
    rows = landing(spark)
    first, second = rows.where("first_name = 'Ada'"), rows.where("first_name <> 'Ada'")
    for part in (first, second, first, rows):
        ingest.append_landing(spark, part, log, aside)
    assert sorted((r["id"], r["first_name"]) for r in ingest.read_log(spark, log).collect()) == [(1, "Ada"), (2, " Bo")]
    # What comes later for a rejected batch is kept aside too.
    late = rows.where("first_name = 'Di'").withColumn("last_name", F.lit("Late"))
    assert ingest.append_landing(spark, late, log, aside).count() == 0
    assert sorted(r["last_name"] for r in ingest.quarantine(spark, aside).read().collect()) == ["Fox", "Late", "Poe"]


def test_append_without_dedupe_keeps_repeats(spark):
    log = scratch_location(spark, "test-log-repeats")
    ingest.append_landing(spark, landing(spark), log, None, dedupe=False)
    rows = ingest.read_log(spark, log).collect()
    assert len(rows) == 3 and sorted(r["id"] for r in rows) == [1, 2, 3]


def test_ensure_tables_creates_missing_and_keeps_existing(spark):
    a = scratch_location(spark, "test-ensure-log")
    b = scratch_location(spark, "test-ensure-history")
    first = {r["table_name"]: r["existed"] for r in ensure_tables(spark, a, b).collect()}
    assert first == {"user_changes": False, "user_history": False}
    second = {r["table_name"]: r["existed"] for r in ensure_tables(spark, a, b).collect()}
    assert second == {"user_changes": True, "user_history": True}
    assert spark.read.parquet(a).schema == LOG_SCHEMA
