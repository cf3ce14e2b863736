"""Structured Streaming versions of the corpus, counting, classification and ingest jobs."""
