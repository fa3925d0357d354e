"""Structured Streaming jobs: continuous scoring and incremental statistics."""
