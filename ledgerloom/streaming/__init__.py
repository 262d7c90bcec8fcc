"""Structured Streaming jobs over daily landing files."""
