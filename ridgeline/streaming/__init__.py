"""Structured Streaming versions of the sales jobs."""
