"""Structured Streaming jobs: incremental document intake and report staging."""
