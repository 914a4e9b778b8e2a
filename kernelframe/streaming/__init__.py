"""Structured Streaming jobs that incrementally update features, clusters and scores."""
