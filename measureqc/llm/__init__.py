"""Operators that prepare training text: deduplication, filtering, scoring and tokenization."""
