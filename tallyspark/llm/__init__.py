"""Preparing documents for language-model training: cleaning, deduplication, scoring and search."""
