"""Preparation of training text at corpus scale: deduplication, filtering, packing, sharding, encoding."""
