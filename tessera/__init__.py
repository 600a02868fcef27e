"""tessera: reusable analytics jobs for a retail bank's raw data, built on Spark.

The package is layered:

* ``tessera.sources``   typed readers for the bank's tables, file ingestion and writers
* ``tessera.functions`` column expressions (text clean-up, IPv4, JSON typing, calendars)
* ``tessera.operators`` generic DataFrame operators (as-of and range joins, latest-per-key,
  table diff, subtotals, pivots, profiles, rankings, islands, graph walks, sketches)
* ``tessera.plans``     the bank's batch jobs; each takes ``(spark, root)`` where ``root`` is
  the folder holding one Parquet file per table, and returns a DataFrame
* ``tessera.streaming`` Structured Streaming jobs over the same feeds

Every job is a DataFrame plan; only summaries of bounded size are collected.
"""

__all__ = ["session"]
