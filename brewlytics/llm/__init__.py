"""Preparation of language-model training data: extraction, filtering, deduplication, mixing, packing, search."""
