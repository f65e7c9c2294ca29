"""Structured Streaming jobs: the current-state ticket table and weekly counters."""
