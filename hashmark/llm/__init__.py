"""Operators that turn a crawled corpus into training data for language models.

This package depends on the library's shared helpers; nothing else in the library depends on it.
"""
