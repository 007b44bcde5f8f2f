"""Preparation of language-model training data: scoring, filtering, deduplication, search, tokens, packing."""
