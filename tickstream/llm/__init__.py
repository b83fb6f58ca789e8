"""Corpus preparation for language-model training: archives, scoring, cleaning, deduplication and packing."""
