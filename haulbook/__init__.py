"""haulbook: freight logbook analytics on Apache Spark.

The library turns three spreadsheet tabs of a trucking logbook (loads, fuel
purchases and other receipts) into typed, linked tables and reports on trip
profitability, lanes, spending and data quality.

Layout:

- ``haulbook.functions``: column expressions (parsing sheet text, trip keys,
  rounding, month buckets).
- ``haulbook.sources``: readers and writers (sheet tables, CSV exports,
  published snapshots, JDBC export).
- ``haulbook.operators``: DataFrame -> DataFrame operators (cleaning, linking,
  validation, profitability, expenses, comparisons, data quality).
- ``haulbook.plans``: end-to-end jobs (publishing, reporting, incremental
  merge) and one entry point per named query taking ``(spark, sheets_dir)``.
- ``haulbook.streaming``: Structured Streaming versions of ingest and reports.
"""

__version__ = "0.1.0"
