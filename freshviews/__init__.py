"""freshviews: keep derived tables fresh on Spark without full recomputes.

The library ingests a JSON ticker feed into partitioned tables, expresses the
ticker and sales models as DataFrame functions, and refreshes stored results by
merging them with the source rows that changed since, so that every merged
result equals a full recompute over the same source versions.

Sub-packages:

* ``functions`` -- column expressions (ticker measures, UTC time buckets, number checks).
* ``operators`` -- generic DataFrame operators (latest row per key, null-safe
  semi and anti joins, top-k, global ordinal, key checks, bucketing).
* ``sources`` -- table loading, versioned reads, feed and message decoding, sinks.
* ``plans`` -- the models, the hot/cold merges and the refresh bookkeeping.
* ``streaming`` -- Structured Streaming ingest and stateful stream jobs.
* ``jobs`` -- runnable jobs taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
