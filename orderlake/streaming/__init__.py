"""Structured Streaming jobs: running token costs and incremental order intake."""
