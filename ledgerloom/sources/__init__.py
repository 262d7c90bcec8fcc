"""Readers and writers: raw tables, daily files, and replaced or appended tables."""
