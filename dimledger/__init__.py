"""dimledger: keep the full history of changing records as a Type 2 dimension on Spark.

An append-only change log of full row images becomes a versioned dimension with one
row per version, a validity interval ``[actual_from, actual_to)`` and a current flag.
The same DataFrame transformations serve single incremental loads, one-pass
backfills over many load batches, and Structured Streaming.

Subpackages:

* ``dimledger.spec`` - which columns are the key, tracked, carried and sequence columns.
* ``dimledger.sources`` - fixed-schema readers, table creation, atomic snapshot
  publishing, landing files and JDBC.
* ``dimledger.functions`` - Column expressions shared by the operators.
* ``dimledger.operators`` - DataFrame -> DataFrame building blocks (staging, merge,
  replay, ingestion, profiling, history analytics, synthetic data).
* ``dimledger.plans`` - durable jobs that read, compute and publish.
* ``dimledger.streaming`` - Structured Streaming entry points.
"""

from dimledger.spec import USERS, DimensionSpec

__all__ = ["DimensionSpec", "USERS"]
