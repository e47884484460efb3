"""Preparing text corpora for model training: scoring, deduplication, mixing, formatting."""
