"""Readers and writers: sheet tables, CSV exports, published snapshots, JDBC."""
