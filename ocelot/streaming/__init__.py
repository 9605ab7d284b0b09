"""Structured Streaming versions of the per-row event extractors."""
