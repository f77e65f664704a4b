"""Structured Streaming versions of the journal loads."""
