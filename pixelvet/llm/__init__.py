"""Operators that prepare text for language model training: filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package.
"""
