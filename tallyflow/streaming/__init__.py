"""Structured Streaming jobs over both topics: ingest, live windows, dedupe and merges."""
