"""Preparation of large text corpora: identification, deduplication, cleaning, tokenising and sharding."""
