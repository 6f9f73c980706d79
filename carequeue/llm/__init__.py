"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""
