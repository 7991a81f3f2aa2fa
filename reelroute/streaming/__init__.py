"""Structured Streaming jobs: continuous cleaning, running route concentration, resumable ingest."""
