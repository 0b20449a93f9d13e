"""zonelog: DNS record dump and web access log analytics on Spark.

The package is a set of plain functions over DataFrames:

- ``zonelog.functions``: column expressions (name depth, IP literal test,
  access log grammar, numeric and time parsing).
- ``zonelog.sources``: readers that turn raw dump and log lines into typed
  tables, and writers for text reports and archives.
- ``zonelog.operators``: filters, audits, aggregates, joins and alias graph
  walks over those tables.
- ``zonelog.plans``: the named jobs, each a function of ``(spark, data_dir)``
  that reads the tables under ``data_dir`` and returns a DataFrame.
- ``zonelog.streaming``: Structured Streaming versions of the ingest and
  counting jobs.
"""

__version__ = "0.1.0"
