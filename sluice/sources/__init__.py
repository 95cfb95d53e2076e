"""Scans of files and databases, and the parallel and incremental imports built on them."""
