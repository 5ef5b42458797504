"""Preparing text corpora for language-model training: scans, near-duplicates, packing and sharding."""
