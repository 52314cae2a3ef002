"""End-to-end jobs and the named queries, each taking ``(spark, sheets_dir)``."""
