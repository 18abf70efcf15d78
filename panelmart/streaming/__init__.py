"""Structured Streaming jobs: incremental measurements, workbook ingest, fetch status."""
