"""Incremental loads as Structured Streaming queries over landing folders."""
