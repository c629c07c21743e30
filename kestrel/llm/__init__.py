"""Operators for preparing text corpora: filtering, deduplication, mixing, encoding, search."""
