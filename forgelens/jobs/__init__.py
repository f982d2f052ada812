"""Batch jobs that modify stored data: ingestion, refresh and table maintenance."""
