"""Structured Streaming jobs: ingest, process, monitor and the live views."""
