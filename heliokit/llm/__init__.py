"""Preparation of training text: deduplication, archives, search, tokens, filters."""
