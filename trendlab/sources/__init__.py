"""Readers of the job's tables with declared schemas."""
