"""Readers and writers: Parquet tables, relational databases, exports and snapshots."""
