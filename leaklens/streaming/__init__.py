"""Structured Streaming jobs: live request scoring and the bounded prediction log."""
