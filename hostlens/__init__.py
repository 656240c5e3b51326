"""hostlens: short-term rental analytics on Spark.

The package cleans listing and review exports, scores review sentiment with a
word lexicon, joins reviews to listings, publishes the joined tables, turns
archived download-catalog pages into a file manifest, and trains classifiers
that recognise top-rated hosts. Every step is a DataFrame transformation that
keeps the data on the cluster; only model parameters and metrics reach the
Spark driver.

Layout:

* ``functions``  -- Column -> Column parsers and encoders (no Python UDFs).
* ``operators``  -- DataFrame -> DataFrame building blocks (unions, dedup,
  skew-aware joins, sentiment scoring, report aggregates).
* ``sources``    -- table loading, CSV / partitioned / JDBC sources and sinks.
* ``plans``      -- the end-to-end jobs, each taking ``(spark, data_dir)``.
* ``streaming``  -- restartable Structured Streaming ingestion of exports.
* ``ml``         -- features, host split, scaling and the five classifiers.
"""

__version__ = "0.1.0"
