"""Structured Streaming jobs that keep bid totals current as quote lines arrive."""

__all__ = []
