"""Structured Streaming jobs: Bronze ingest, Silver ingest, live reports."""
