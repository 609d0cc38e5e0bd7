"""Whole jobs: over a folder of tables, the trend job with its results table, the ingest job, the learned sentence model."""
