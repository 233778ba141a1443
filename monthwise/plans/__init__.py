"""Batch jobs that write their results: reports, ingestion and incremental loads."""
