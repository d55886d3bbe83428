"""Preparation of training text: deduplication, filtering, scans, token counts, packing and shards."""
