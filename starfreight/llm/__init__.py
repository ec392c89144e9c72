"""Preparation of text for language-model training: filters, scans, deduplication, encoding and sharding."""
