"""Preparing text corpora for language-model training: sharding, deduplication, filtering, packing, tokens."""
