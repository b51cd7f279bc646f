"""Structured Streaming jobs for the listing update topic."""

__all__ = []
