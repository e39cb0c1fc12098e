"""Structured Streaming versions of the panel jobs: exactly-once, restartable."""
