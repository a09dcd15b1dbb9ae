"""Operators that prepare web text for training language models: search, cleaning, deduplication, packing."""
