"""Preparing text corpora for language-model training: filters, near-duplicates, mixing, sharding, counts."""
