"""Structured Streaming jobs: the alert job, the reading tap, the alert
consumer and the reading publisher."""
