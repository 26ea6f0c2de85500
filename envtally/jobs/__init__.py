"""Batch jobs that write data: ingestion, maintenance, publishing and export."""
