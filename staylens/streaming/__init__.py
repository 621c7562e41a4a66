"""Structured Streaming versions of the booked-night and review counts."""
