"""Preparation of large text corpora for training: filtering, deduplication, redaction, packing."""
