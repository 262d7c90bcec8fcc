"""Preparation of text corpora for training: packing, filtering, deduplication, search and archives."""
