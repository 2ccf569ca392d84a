"""Operators that prepare web text for training language models: archives, filters, deduplication, search, tokens."""
