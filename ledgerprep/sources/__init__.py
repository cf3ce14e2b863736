"""Readers and writers: Parquet tables, headed CSV, raw CSV exports, snapshots and corpora."""
