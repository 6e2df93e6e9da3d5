"""Preparation of text for language-model training: extraction, deduplication, quality, encoding, packing."""
