"""Preparing text corpora for language-model training: quality rules and
scores, near-duplicate removal, secret scans, source mixing, sharding,
token files, sequence packing, URL filters and vector search."""
