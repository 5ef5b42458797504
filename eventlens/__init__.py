"""eventlens: batch and streaming analytics over raw event tables on Apache Spark.

The package is organised by concern:

* ``functions``  -- column expressions (tokenizing, record parsing, time buckets, labels).
* ``operators``  -- DataFrame-to-DataFrame building blocks: projections and routing, skew-safe
  ordered scans (running aggregates, previous/next row), windows, lateness audits, match-once
  joins, timers and sketches.
* ``sources``    -- readers and writers: tables, text, the message landing zone, an
  offset-addressed table source, Kafka and JDBC.
* ``streaming``  -- Structured Streaming jobs and stateful processors.
* ``plans``      -- ready-made analyses, each a function of ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
