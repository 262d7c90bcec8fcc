"""Reusable DataFrame -> DataFrame building blocks of the warehouse models."""
