"""tidemark: batch and streaming ingestion of daily JSON drops on Apache Spark.

The library lands raw drops with provenance, types them against declared schemas,
quarantines rows that break the feed's rules, keeps the latest record per key and
maintains type-2 history for dimensions. Everything is expressed with the Spark
DataFrame API so that Catalyst plans it and the work scales with the cluster.

Subpackages:

* ``functions``  column expressions (safe casts, rules, time helpers, text rendering)
* ``sources``    readers and writers (landing lines, partitioned tables, dimension store,
                 declared tables, JSON export)
* ``operators``  DataFrame -> DataFrame building blocks (dedup, split, merges, SCD2,
                 point-in-time join, sketches)
* ``plans``      the jobs: daily loads, backfills, history builds and reports
* ``streaming``  Structured Streaming forms of the loads
"""

__all__ = ["feeds"]
