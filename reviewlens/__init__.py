"""reviewlens: Spark-native analytics for a product catalogue and its customer reviews.

The library profiles reviewers, audits data quality, builds per-product features,
embeds and encodes product text and categories, and trains rating models. Every
operation is a lazy DataFrame transformation (or an MLlib fit) so that Catalyst
plans, prunes and partitions the work; nothing large passes through the driver.

Layout:

* ``sources``   - typed table loading (parquet or CSV) and report/table sinks.
* ``functions`` - column expressions: missing-token cleaning, Python-literal
  decoding, epoch years, rounding, tokenising.
* ``operators`` - reusable DataFrame operators: summaries, exact quantiles
  that scale with distinct values, key matching and size-checked broadcasts.
* ``plans``     - the analyses themselves, as DataFrame -> DataFrame functions.
* ``streaming`` - Structured Streaming versions of the review ingest and the
  running per-key aggregates.
* ``jobs``      - one ``(spark, root)`` entry point per analysis, reading the
  tables stored under ``root``; ``python -m reviewlens <job> <root>`` runs one.
"""

__all__ = ["jobs"]
