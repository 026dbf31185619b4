"""Structured Streaming jobs. Each `start_*` function takes a stream and returns its query."""
