"""Structured Streaming forms of the continuous jobs: payload ingest, refresh runs, live quotes and live trades."""
